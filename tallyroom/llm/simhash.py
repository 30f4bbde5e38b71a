"""SimHash fingerprints of texts, and the groups whose fingerprints differ in few bits.

Pairs are found by a vantage-point tree. Each level has a vantage point on eight bits of the
fingerprint, and its branches are the Hamming distances from it. Two fingerprints can't differ in
fewer bits than their distances from a vantage point do, and as every level looks at other bits,
these bounds add up: a search enters the branches around its own only as long as the sum stays
within the allowed difference. The upper levels deal the fingerprints into shards, and searches
that reach over a boundary are sent to the shards beyond it; each shard goes on with the lower
levels. The result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyroom.llm.common import stored
from tallyroom.llm.components import components

_LEVELS = 8
_VANTAGE = np.uint64(0x9E3779B97F4A7C15)
_MASKS = [np.uint64(0x0101010101010101 << level) for level in range(_LEVELS)]  # one bit of each byte

SHARD_LEVELS = 3  # so there are at most 9**3 shards, and a fingerprint searches up to 32 of them
TILE = 100_000  # fingerprints of a shard that one task compares searches with
_BATCH = 100_000  # shingles whose bits are counted at once
_MATRIX = 1_000_000  # pairs compared at once
_SALTS = 16


def fingerprint(text: str | None, words_per_shingle: int, seed: int) -> int:
    """The SimHash of a text's shingles, as a signed 64-bit integer; 0 without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words])
    starts = [0, *ends[:-1].tolist()][:max(1, len(words) - words_per_shingle + 1)]
    ends = (ends[min(words_per_shingle, len(words)) - 1:] - 1).tolist()
    counts = np.zeros(64, np.int64)
    for at in range(0, len(starts), _BATCH):
        hashes = b"".join([xxhash.xxh64_digest(joined[a:b], seed) for a, b in zip(starts[at:at + _BATCH], ends[at:at + _BATCH])])
        counts += np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(starts)).tobytes(), "big", signed=True)


def _fingerprints(words_per_shingle: int, seed: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(text.as_py(), words_per_shingle, seed) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found, pa.int64())], ["id", "fingerprint"])

    return run


def _branch(prints: np.ndarray, level: int) -> np.ndarray:
    """Distance of each fingerprint from the vantage point of `level`, 0 to 8."""
    return np.bitwise_count((prints ^ _VANTAGE) & _MASKS[level]).astype(np.int64)


def _searches(levels: int, bits: int):
    """Every fingerprint once as held by its shard (left < 0), and as a search of each shard it may reach.

    Of two shards within reach of each other only the first searches the other.
    """
    steps = [step for step in product(range(-bits, bits + 1), repeat=levels) if sum(map(abs, step)) <= bits and step >= (0,) * levels]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = batch.column("fingerprint").to_numpy().view(np.uint64)
            ids = batch.column("id")
            at = [_branch(prints, level) for level in range(levels)]
            own = sum((branch * 9**i for i, branch in enumerate(at)), np.zeros(len(prints), np.int64))
            for step in [None, *steps]:
                moved = [branch + by for branch, by in zip(at, step or (0,) * levels)]
                inside = np.flatnonzero(np.all([(0 <= m) & (m <= 8) for m in moved], axis=0)) if moved else np.arange(len(prints))
                shard = own if step is None else sum((m * 9**i for i, m in enumerate(moved)), np.zeros(len(prints), np.int64))
                left = -1 if step is None else bits - sum(map(abs, step))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(shard[inside]), pa.array(np.full(len(inside), left, np.int32)), ids.take(pa.array(inside)),
                     pa.array(prints[inside].view(np.int64))], ["shard", "left", "id", "fingerprint"])

    return run


def _matches(held: np.ndarray, asked: np.ndarray, left: np.ndarray, level: int, bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links (positions in two index arrays' values) between `asked` and `held` that connect all matching pairs.

    held, asked: fingerprints with their positions, as arrays of two columns.
    """
    if not len(held) or not len(asked):
        return
    if level == _LEVELS or len(held) <= 64:
        rows = max(1, _MATRIX // len(held))
        for at in range(0, len(asked), rows):
            some = asked[at:at + rows]
            differ = np.bitwise_count(some[:, :1] ^ held[:, 0])
            one, other = np.nonzero((differ <= bits) & (differ > 0))
            first = np.diff(one, prepend=-1) > 0
            yield some[one[first], 1], held[other[first], 1]
            # What one search finds hangs together: a chain says so in fewer links than all pairs.
            chain = np.unique(np.stack([other[:-1], other[1:]])[:, ~first[1:]], axis=1)
            yield held[chain[0], 1], held[chain[1], 1]
        return
    branches, reached = _branch(held[:, 0], level), _branch(asked[:, 0], level)
    for branch in np.unique(branches):
        rest = left - np.abs(reached - branch)
        near = rest >= 0
        yield from _matches(held[branches == branch], asked[near], rest[near], level + 1, bits)


def _search_shard(levels: int, bits: int):
    def run(rows: pa.Table) -> pa.Table:
        left = rows["left"].to_numpy()
        ids = rows["id"].to_numpy()
        both = np.stack([rows["fingerprint"].to_numpy().view(np.uint64), np.arange(len(ids), dtype=np.uint64)], axis=1)
        asks = left >= 0
        links = [np.stack(pair) for pair in _matches(both[~asks], both[asks], left[asks].astype(np.int64), levels, bits)]
        a, b = ids[np.unique(np.concatenate(links, axis=1), axis=1).astype(np.int64)] if links else np.zeros((2, 0), np.int64)
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return run


def near_fingerprints(prints: DataFrame, bits: int, levels: int = SHARD_LEVELS) -> DataFrame:
    """Links (a, b) between the ids of distinct fingerprints (id, fingerprint) that connect all near pairs.

    The first `levels` levels of the tree make the shards. A shard is compared in tiles of about
    TILE fingerprints, so a crowded one is several tasks; with billions of fingerprints, use a
    fourth level.
    """
    rows = prints.mapInArrow(_searches(levels, bits), "shard bigint, left int, id bigint, fingerprint bigint")
    held = rows.where("left < 0")
    sizes = held.groupBy("shard").agg(F.ceil(F.count(F.lit(1)) / TILE).cast("int").alias("tiles"))
    dealt = rows.join(F.broadcast(sizes), "shard")
    own_tile = F.array(F.pmod(F.xxhash64("fingerprint"), F.col("tiles")).cast("int"))
    every_tile = F.sequence(F.lit(0), F.col("tiles") - 1)
    dealt = dealt.withColumn("tile", F.explode(F.when(F.col("left") < 0, own_tile).otherwise(every_tile)))
    return dealt.groupBy("shard", "tile").applyInArrow(_search_shard(levels, bits), "a bigint, b bigint")


def near_duplicates(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", words_per_shingle: int = 3,
                    seed: int = 42, bits: int = 3) -> DataFrame:
    """Per row of `docs`: its id, its fingerprint (16 hexadecimal digits) and component_id.

    Words are parted by ASCII white space, A-Z lower-cased; every run of `words_per_shingle` words
    is hashed, repeats included, and a text with fewer words as a whole. A bit is set in the
    fingerprint if it is set in more than half of the hashes. Rows whose fingerprints differ in at
    most `bits` bits are linked, and component_id is the smallest id reachable by links. Null and
    blank texts have fingerprint 0, which is linked like any other. Rows without an id link
    nothing and have no component; rows that repeat an id count each by its own text.
    """
    texts = docs.select(F.col(doc_id).cast("bigint").alias("id"), F.col(text).alias("text"))
    signed = stored(texts.mapInArrow(_fingerprints(words_per_shingle, seed), "id bigint, fingerprint bigint"))
    firsts = stored(signed.where("id IS NOT NULL").groupBy("fingerprint").agg(F.min("id").alias("first_id")))
    # A fingerprint goes by its number here, as texts that share an id may have different ones.
    links = near_fingerprints(firsts.select(F.col("fingerprint").alias("id"), "fingerprint"), bits)
    groups = components(links)
    named = firsts.join(groups, firsts["fingerprint"] == groups["id"], "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("group"))
    smallest = named.groupBy("group").agg(F.min("first_id").alias("component_id"))
    # One fingerprint may belong to a third of all rows, so each is looked up under several keys.
    looked_up = named.join(smallest, "group").select("fingerprint", "component_id", F.explode(F.sequence(F.lit(0), F.lit(_SALTS - 1))).alias("salt"))
    salted = signed.withColumn("salt", F.pmod(F.xxhash64("id"), F.lit(_SALTS)).cast("int"))
    return salted.join(looked_up, ["fingerprint", "salt"], "left").select(
        F.col("id").alias(doc_id), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        F.when(F.col("id").isNotNull(), F.col("component_id")).alias("component_id"))
