"""Remove passages that an earlier document holds, with suffix arrays built column by column.

Every window of `width` bytes belongs to the bucket of its anchor, the smallest hash of 12
neighbouring bytes in it, so equal windows of any two documents meet in one bucket. Windows in
a row with one anchor travel together as a piece of at most `2 * width` bytes. A task sends each
distinct piece of its documents once, for the smallest id; later copies are repeats already.

A bucket sorts all suffixes of its pieces at once: each round puts one more byte of every piece
in front, from the last to the first, and merges the new suffixes into the Burrows-Wheeler
transform and the common prefixes of the collection. Both lie in files that a round reads and
writes from start to end. Suffixes in a row with common prefixes of `width` bytes are equal
windows; the smallest id among them keeps its bytes.

Pieces count as equal when their 64-bit hashes are. The pieces hold every byte about 3.4 times,
and travel compressed.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyroom.llm.common import packed, stored, with_result
from tallyroom.llm.texthash import mixed

ANCHOR = 12
#: Bytes of text that are cut at a time, bytes of pieces that are sent at a time, and those that are sorted together.
SLICE, SEND, COLLECTION = 500_000, 30_000_000, 300_000
#: Bytes of text for each bucket.
BUCKET = 4_000_000
#: Repeated ids up to this number are sent to every executor (8 bytes each).
BROADCAST_IDS = 1_000_000
_SPANS = "id bigint, version int, start int, stop int"
_PIECES = f"{_SPANS}, bucket int, pieces binary"
_COLUMNS = ["id", "version", "start", "stop", "bucket", "pieces"]
_ZSTD = pa.Codec("zstd", 6)


def _grams(data: np.ndarray) -> np.ndarray:
    """A hash of the ANCHOR bytes (8 to 16) at each position."""
    words = np.ndarray(len(data) - 7, "<u8", np.ascontiguousarray(data), strides=(1,)).copy()
    return mixed(words[:len(words) - ANCHOR + 8] * np.uint64(0x9E3779B97F4A7C15) + mixed(words[ANCHOR - 8:]))


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions of all ranges, one after the other."""
    ends = np.cumsum(lengths, dtype=np.int64)
    return np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)


def _contents(grams: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each piece, from its grams and their places in it."""
    plain = np.append(np.uint64(0), np.cumsum(grams))
    placed = np.append(np.uint64(0), np.cumsum(grams * np.arange(len(grams), dtype=np.uint64)))
    ends = starts + lengths - ANCHOR + 1
    total = plain[ends] - plain[starts]
    return mixed(total) + placed[ends] - placed[starts] - total * starts.astype(np.uint64)


def _smallest(keys: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The number of each row's key, and per key the first row with the smallest id and that with the largest."""
    order = np.lexsort((ids, keys))
    first = np.append(True, keys[order][1:] != keys[order][:-1])
    number = np.empty(len(keys), np.int64)
    number[order] = np.cumsum(first) - 1
    at = np.flatnonzero(first)
    return number, order[at], order[np.append(at[1:], len(keys)) - 1]


def cut_pieces(data: np.ndarray, ends: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and anchor of the pieces of all texts in `data`, which end at `ends`; and the grams."""
    grams = _grams(data)
    anchors, have, want = grams, 1, width - ANCHOR + 1
    while have < want:
        step = min(have, want - have)
        anchors = np.minimum(anchors[:-step], anchors[step:])
        have += step
    inside = np.ones(len(anchors), bool)
    across = (ends[:, None] - np.arange(1, width)).ravel()
    inside[across[(across >= 0) & (across < len(inside))]] = False
    new = np.append(True, (anchors[1:] != anchors[:-1]) | (inside[1:] != inside[:-1]))
    starts = np.flatnonzero(new)
    windows = np.diff(np.append(starts, len(anchors)))
    starts, windows = starts[inside[starts]], windows[inside[starts]]
    parts = -(-windows // want)
    nth = _ranges(np.zeros(len(parts), np.int64), parts)
    starts, windows = np.repeat(starts, parts) + nth * want, np.repeat(windows, parts) - nth * want
    return starts, np.minimum(windows, want) + width - 1, anchors[starts], grams


def _pack(ids: np.ndarray, versions: np.ndarray, at: np.ndarray, lengths: np.ndarray, data: np.ndarray) -> bytes:
    """Pieces as bytes: their numbers first, then what they hold.

    Ids and versions become differences, and the first bytes of all numbers come before the second
    ones and so on. That and a stream of their own make them compress better.
    """
    steps = (np.diff(ids, prepend=np.int64(0)), np.diff(versions, prepend=np.int32(0)), at, lengths)
    numbers = _ZSTD.compress(b"".join(x.view(np.uint8).reshape(len(x), -1).T.tobytes() for x in steps), asbytes=True)
    return np.array([len(ids), len(data), len(numbers)], np.int64).tobytes() + numbers + _ZSTD.compress(data.tobytes(), asbytes=True)


def _unpack(blob: bytes) -> list[np.ndarray]:
    n, size, middle = np.frombuffer(blob, np.int64, 3).tolist()
    raw, at, out = _ZSTD.decompress(blob[24:24 + middle], 17 * n, asbytes=True), 0, []
    for kind in map(np.dtype, (np.int64, np.int32, np.int32, np.uint8)):
        places = np.frombuffer(raw, np.uint8, n * kind.itemsize, at).reshape(kind.itemsize, n)
        out.append(np.ascontiguousarray(places.T).view(kind).ravel())
        at += places.nbytes
    ids, versions, *rest = out
    data = np.frombuffer(_ZSTD.decompress(blob[24 + middle:], size, asbytes=True), np.uint8)
    return [np.cumsum(ids, dtype=np.int64), np.cumsum(versions, dtype=np.int32), *rest, data]


def _span_rows(ids: np.ndarray, versions: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> list[pa.Array]:
    return [pa.array(ids), pa.array(versions, pa.int32()), pa.array(starts.astype(np.int32)), pa.array(stops.astype(np.int32))]


def _pieces(batch: pa.RecordBatch, width: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Per slice of the texts, its pieces: id, version, start in the text, length, anchor, hash, and all their bytes."""
    texts = batch["text"].cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    ids, versions = batch["id"].to_numpy(), batch["version"].to_numpy()
    for low in range(0, len(data) - width + 1, SLICE):
        part = data[low:low + SLICE + width - 1]
        near = offsets[1:][(offsets[1:] > low) & (offsets[1:] < low + len(part) + width)]
        starts, lengths, anchors, grams = cut_pieces(part, near - low, width)
        doc = np.searchsorted(offsets[1:], starts + low, "right")
        yield (ids[doc], versions[doc], (starts + low - offsets[doc]).astype(np.int32), lengths.astype(np.uint8), anchors,
               _contents(grams, starts, lengths), part[_ranges(starts, lengths)])


def _joined(ids: np.ndarray, versions: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> list[np.ndarray]:
    """The same spans with those that follow each other and touch made one."""
    new = (np.diff(ids) != 0) | (np.diff(versions) != 0) | (starts[1:] < starts[:-1]) | (starts[1:] > stops[:-1])
    first, last = np.append(True, new)[:len(ids)], np.append(new, True)[:len(ids)]
    return [ids[first], versions[first], starts[first], stops[last]]


def _send(pieces: list[tuple[np.ndarray, ...]], buckets: int) -> Iterator[pa.RecordBatch]:
    """Packed pieces by bucket, and the spans of pieces that a smaller id in the list holds."""
    ids, versions, at, lengths, anchors, contents, data = map(np.concatenate, zip(*pieces))
    if not len(ids):
        return
    number, first, _ = _smallest(contents, ids)
    later = ids > ids[first][number]
    known = _span_rows(*_joined(ids[later], versions[later], at[later], at[later] + lengths[later]))
    n = len(known[0])
    yield pa.RecordBatch.from_arrays([*known, pa.nulls(n, pa.int32()), pa.nulls(n, pa.binary())], _COLUMNS)
    starts = np.cumsum(lengths, dtype=np.int64) - lengths
    bucket = (mixed(anchors) % np.uint64(buckets)).astype(np.int32)
    order = np.flatnonzero(~later)
    order = order[np.argsort(bucket[order], kind="stable")]
    edges = np.flatnonzero(np.diff(bucket[order], prepend=-1, append=-1))
    blobs = [_pack(ids[rows], versions[rows], at[rows], lengths[rows], data[_ranges(starts[rows], lengths[rows])])
             for rows in np.split(order, edges[1:-1])]
    none = [pa.nulls(len(blobs), t) for t in (pa.int64(), pa.int32(), pa.int32(), pa.int32())]
    yield pa.RecordBatch.from_arrays([*none, pa.array(bucket[order[edges[:-1]]]), pa.array(blobs, pa.binary())], _COLUMNS)


def _insert_column(bwt: np.ndarray, lcp: np.ndarray, newest: np.ndarray, symbols: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge one more suffix of each unfinished text into the transform and the common prefixes.

    `newest` has the rows of their last suffixes and `symbols` what stands before the new ones.
    Returns both columns anew and the rows of the new suffixes.
    """
    source = np.argsort(bwt, kind="stable")[np.count_nonzero(bwt == 0):]
    row = np.empty(len(bwt), np.int64)
    row[source] = texts + np.arange(len(source))
    at = row[newest]
    fresh = np.zeros(texts + len(source), bool)
    fresh[at] = True
    new_bwt, new_lcp = np.empty(len(fresh), np.uint8), np.empty(len(fresh), np.uint8)
    new_bwt[~fresh], new_lcp[~fresh], new_bwt[at] = bwt, lcp, symbols
    changed = np.flatnonzero(fresh[texts:] | np.append(False, fresh[texts:-1]))
    last, this = source[changed - 1], source[changed]
    new_lcp[texts + changed] = 0
    same = (changed > 0) & (bwt[last] == bwt[this])
    if same.any():
        between = np.stack([last[same] + 1, this[same] + 1], 1).ravel()
        new_lcp[texts + changed[same]] = 1 + np.minimum.reduceat(np.append(lcp, np.uint8(0)), between)[::2]
    return new_bwt, new_lcp, at


def first_holders(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, ids: np.ndarray, width: int) -> np.ndarray:
    """For every window of every text, text by text, the smallest id of a text that holds it."""
    texts = len(starts)
    with tempfile.TemporaryFile() as bwt_file, tempfile.TemporaryFile() as lcp_file:
        # 0 marks the start of a text; no byte of UTF-8 text is 255
        bwt, lcp = data[starts + lengths - 1] + np.uint8(1), np.zeros(texts, np.uint8)
        newest = alive = np.arange(texts)
        for size in range(1, int(lengths.max()) + 1):
            for file, column in ((bwt_file, bwt), (lcp_file, lcp)):
                file.seek(0)
                file.write(column)
                file.seek(0)
            left = lengths[alive] > size
            symbols = np.where(left, data[starts[alive] + np.maximum(lengths[alive] - size - 1, 0)] + np.uint8(1), 0).astype(np.uint8)
            columns = (np.frombuffer(file.read(), np.uint8) for file in (bwt_file, lcp_file))
            bwt, lcp, newest = _insert_column(*columns, newest, symbols, texts)
            newest, alive = newest[left], alive[left]
    # walk from the end of each text to its start to learn which suffix lies in which row
    row = np.empty(len(bwt), np.int64)
    row[np.argsort(bwt, kind="stable")[texts:]] = np.arange(texts, len(bwt))
    before = np.cumsum(lengths) - lengths
    suffix, holder = np.full(len(bwt), -1), np.empty(len(bwt), np.int64)
    at = alive = np.arange(texts)
    holder[at] = ids
    for size in range(1, int(lengths.max()) + 1):
        alive, at = alive[lengths[alive] >= size], row[at[lengths[alive] >= size]]
        suffix[at], holder[at] = before[alive] + lengths[alive] - size, ids[alive]
    group = np.append(True, lcp[1:] < width)
    smallest = np.minimum.reduceat(holder, np.flatnonzero(group))[np.cumsum(group) - 1]
    out = np.empty(lengths.sum(), np.int64)
    out[suffix[texts:]] = smallest[texts:]
    return out[_ranges(before, lengths - width + 1)]


def _shared_keys(grams: np.ndarray, starts: np.ndarray, ends: np.ndarray, anchors: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes that pieces with an equal window have in common, and the piece of each.

    A window reaches at least half of its other bytes beyond the anchor on one side. So each
    anchor gives two keys: the anchor with that many bytes before it, and with those after it.
    """
    reach = (width - ANCHOR + 1) // 2
    piece = np.repeat(np.arange(len(starts)), ends - starts)
    place = _ranges(starts, ends - starts)
    here = grams[place] == anchors[piece]
    piece, place = piece[here], place[here]
    keys, owners = [], []
    for side, step in enumerate((-reach, reach)):
        fits = (place + step >= starts[piece]) & (place + step < ends[piece])
        at = place[fits]
        # up to a width of 50, these three grams leave no byte out
        keys.append(mixed(grams[at] + np.uint64(side)) + mixed(grams[at + step] ^ np.uint64(side)) + grams[at + step // 2])
        owners.append(piece[fits])
    return np.concatenate(keys), np.concatenate(owners)


def _repeats(blobs: list[bytes], width: int) -> Iterator[pa.RecordBatch]:
    """Spans of a bucket's pieces that a smaller id holds."""
    hashed, keys, count = [], [], 0
    for blob in blobs:
        *columns, lengths, data = _unpack(blob)
        lengths = lengths.astype(np.int64)
        starts, grams = np.cumsum(lengths) - lengths, _grams(data)
        ends = np.stack([starts, starts + lengths - ANCHOR + 1], 1).ravel()
        anchors = np.minimum.reduceat(np.append(grams, np.uint64(0)), ends)[::2]
        key, owner = _shared_keys(grams, starts, ends[1::2], anchors, width)
        hashed.append((*columns, lengths, data, anchors, _contents(grams, starts, lengths)))
        keys.append((key, owner + count))
        count += len(lengths)
    ids, versions, at, lengths, data, anchors, content = map(np.concatenate, zip(*hashed))
    key, owner = map(np.concatenate, zip(*keys))
    del hashed, keys
    starts = np.cumsum(lengths) - lengths
    key_of, low, high = _smallest(key, ids[owner])
    candidate = np.zeros(len(ids), bool)
    candidate[owner[(ids[owner[low]] < ids[owner[high]])[key_of]]] = True
    # pieces without a key of another document have no repeats
    shared = np.flatnonzero(candidate)
    if not len(shared):
        return
    text_of, first, _ = _smallest(content[shared], ids[shared])
    texts = shared[first]
    windows = lengths[texts] - width + 1
    before = np.cumsum(windows) - windows
    holders = np.repeat(ids[texts], windows)
    # texts are compared with those of their anchor, in collections of whole anchors; one alone needs no sorting
    order = np.argsort(anchors[texts], kind="stable")
    opens = np.append(True, anchors[texts[order]][1:] != anchors[texts[order]][:-1])
    several = ~(opens & np.append(opens[1:], True))
    order, opens = order[several], opens[several]
    collection = np.maximum.accumulate(np.where(opens, np.cumsum(lengths[texts[order]]) // COLLECTION, 0))
    for some in np.split(order, np.flatnonzero(np.diff(collection)) + 1) if len(order) else ():
        rows = texts[some]
        holders[_ranges(before[some], windows[some])] = first_holders(data, starts[rows], lengths[rows], ids[rows], width)
    for low in range(0, len(shared), 20_000):
        rows, text = shared[low:low + 20_000], text_of[low:low + 20_000]
        owner = np.repeat(np.arange(len(rows)), windows[text])
        repeated = holders[_ranges(before[text], windows[text])] < ids[rows][owner]
        place, owner = _ranges(at[rows].astype(np.int64), windows[text])[repeated], owner[repeated]
        if len(owner):
            new = np.append(True, (np.diff(owner) != 0) | (np.diff(place) != 1))
            ends = np.append(np.flatnonzero(new)[1:], len(owner)) - 1
            piece = rows[owner[new]]
            yield pa.RecordBatch.from_arrays(_span_rows(ids[piece], versions[piece], place[new], place[ends] + width), _COLUMNS[:4])


def repeated_spans(docs: DataFrame, width: int) -> DataFrame:
    """Overlapping spans (id, version, start, stop) of repeated bytes in `docs` (id, version, text)."""
    buckets = (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BUCKET + 1

    def send(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for pieces in _pieces(batch, width):
                held.append(pieces)
                size += len(pieces[-1])
                if size > SEND:
                    yield from _send(held, buckets)
                    held, size = [], 0
        if held:
            yield from _send(held, buckets)

    def settle(table: pa.Table) -> pa.Table:
        schema = pa.schema([("id", pa.int64()), ("version", pa.int32()), ("start", pa.int32()), ("stop", pa.int32())])
        known = table.filter(pa.compute.is_valid(table["id"])).select(schema.names).cast(schema)
        blobs = [b for b in table["pieces"].to_pylist() if b is not None]
        found = _repeats(blobs, width) if blobs else ()
        return pa.concat_tables([known, pa.Table.from_batches(found, schema)])

    sent = docs.where(F.col("id").isNotNull() & (F.octet_length("text") >= width)).mapInArrow(send, _PIECES)
    # spans that are known already go along with the bucket that their place names
    sent = sent.withColumn("bucket", F.coalesce("bucket", F.pmod(F.hash("id", "start"), F.lit(buckets))))
    return sent.groupBy("bucket").applyInArrow(settle, _SPANS)


def with_versions(rows: DataFrame) -> DataFrame:
    """Add `version`: a hash of the text where several rows have the id, else 0."""
    ids = stored(rows.groupBy("id").count().where("count > 1 AND id IS NOT NULL").select("id", F.lit(True).alias("again")))
    few = ids.count() <= BROADCAST_IDS
    rows = rows.join(F.broadcast(ids) if few else ids, "id", "left")
    return rows.withColumn("version", F.when(F.col("again"), F.hash("text")).otherwise(0)).drop("again")


def _without(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Take the spans out of each text: what is left, bytes removed, and runs of them."""
    left, removed, runs = [], [], []
    for text, starts, stops in zip(batch["text"], batch["starts"], batch["stops"]):
        data = text.as_buffer() if text.is_valid else b""
        data = np.frombuffer(data, np.uint8) if len(data) else np.empty(0, np.uint8)
        if not starts.is_valid:
            left.append(data.tobytes())
            removed.append(0)
            runs.append(0)
            continue
        depth = (np.bincount(starts.values.to_numpy(), minlength=len(data) + 1)
                 - np.bincount(stops.values.to_numpy(), minlength=len(data) + 1))
        gone = np.cumsum(depth)[:-1] > 0
        left.append(data[~gone].tobytes())
        removed.append(int(gone.sum()))
        runs.append(int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1)))
    return pa.RecordBatch.from_arrays([batch["row"], pa.array(left, pa.binary()), pa.array(removed, pa.int64()), pa.array(runs, pa.int64())],
                                      ["row", "left", "removed", "runs"])


def drop_repeated_passages(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", width: int = 50) -> DataFrame:
    """`docs` with repeated bytes taken out, and columns kept (binary), n_removed and n_spans.

    A byte goes if a string of `width` bytes (16 to 128) that covers it also starts in a document
    with a smaller id. Strings are judged on the texts as given and never cross documents. `kept`
    is binary because a cut may fall inside a character. Ids are whole numbers. Null text counts as
    empty. Rows without an id keep all bytes; rows that repeat an id don't remove each other's.
    Columns of `docs` named like the new ones are replaced.
    """
    rows = docs.select(packed(docs).alias("row"), F.col(doc_id).cast("long").alias("id"), F.col(text).cast("binary").alias("text"))
    rows = with_versions(rows)
    spans = repeated_spans(rows.select("id", "version", "text"), width)
    spans = spans.groupBy("id", "version").agg(F.collect_list("start").alias("starts"), F.collect_list("stop").alias("stops"))
    rows = rows.drop("text").join(spans, ["id", "version"], "left")
    rows = rows.select("row", F.col("row").getField(text).cast("binary").alias("text"), "starts", "stops")
    cut = rows.mapInArrow(lambda batches: map(_without, batches), f"row {rows.schema['row'].dataType.simpleString()}, left binary, removed bigint, runs bigint")
    return with_result(cut, docs, "row", kept=F.col("left"), n_removed=F.col("removed"), n_spans=F.col("runs"))
