"""Byte-level BPE encoding and decoding with recursive SQL.

Each task splits its texts into pieces and encodes every distinct piece once. The pieces'
bytes become token-position rows in DuckDB; a recursive query joins neighbouring tokens with
the merge table and contracts each piece's leftmost pair of lowest rank, until no pair
merges. An ordered aggregation of token bytes decodes. A worker remembers between `CACHE` and twice as many
pieces and forgets those not met for longest, so memory doesn't grow with the corpus.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
from collections.abc import Iterable, Iterator

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyroom.llm.common import packed, packed_column, with_result

#: Contractions, letters, digits, other characters (each with one leading space), white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CACHE = 500_000
#: The same for workers that keep nothing from task to task (see encode).
SMALL_CACHE = 50_000
BLOCK = 60_000
#: Longer pieces (bytes) are merged by a heap: the rows of the query grow with length squared.
LONG = 64

ENCODE = """
WITH RECURSIVE bpe(done, word, pos, token) AS (
    SELECT false, word, pos, token FROM letters
  UNION ALL
    SELECT best IS NULL, word, pos,
           CASE WHEN pos = best % 1048576 THEN (best // 1048576)::INT ELSE token END
    FROM (SELECT *, min(pair) OVER (PARTITION BY word) AS best
          FROM (SELECT n.*, m.merged * 1048576 + n.pos AS pair
                FROM (SELECT word, pos, token, lead(token) OVER w AS next_token,
                             lead(word) OVER w AS next_word, lag(pos) OVER w AS last_pos
                      FROM bpe WHERE NOT done WINDOW w AS (ORDER BY word, pos)) n
                LEFT JOIN merges m ON n.token = m.head AND n.next_token = m.tail AND n.word = n.next_word))
    WHERE best IS NULL OR pos = 0 OR last_pos <> best % 1048576
)
SELECT word, list(token ORDER BY pos) AS ids FROM bpe WHERE done GROUP BY word
"""

DECODE = """
SELECT word, string_agg(t.hex, '' ORDER BY pos) AS hex
FROM (SELECT word, unnest(ids) AS token, generate_subscripts(ids, 1) AS pos FROM sequences) s
JOIN tokens t USING (token) GROUP BY word
"""


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks of a file with lines of base64 token and rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def packed_ids(sequences: pa.ListArray) -> list[bytes]:
    """Each sequence as little-endian 32-bit integers."""
    ids = sequences.flatten().to_numpy().astype("<u4").tobytes()
    ends = (4 * np.cumsum(pc.list_value_length(sequences).to_numpy())).tolist()
    return [ids[a:b] for a, b in zip([0, *ends], ends)]


class Codec:
    """Encodes and decodes pieces of text by the given ranks, which must hold all 256 bytes."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN, cache_size: int | None = None):
        self.cache_size = CACHE if cache_size is None else cache_size
        self.ranks, self.split = ranks, regex.compile(pattern).findall
        self.byte = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        pairs = [(ranks[t[:i]], ranks[t[i:]], rank) for t, rank in ranks.items()
                 for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks]
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "500MB"})
        self._table("pairs", {"head": pa.int32(), "tail": pa.int32(), "merged": pa.int64()}, *zip(*pairs) if pairs else ([], [], []))
        self.db.execute("CREATE TABLE merges AS FROM pairs")
        self._table("names", {"token": pa.int32(), "hex": pa.string()}, list(ranks.values()), [t.hex() for t in ranks])
        self.db.execute("CREATE TABLE tokens AS FROM names")
        self.cache: dict[str, tuple[bytes, bytes]] = {}
        self.older = self.cache

    def _table(self, name: str, types: dict[str, pa.DataType], *columns) -> None:
        self.db.register(name, pa.table({c: pa.array(v, t) for (c, t), v in zip(types.items(), columns)}))

    def encode_pieces(self, pieces: list[bytes]) -> pa.ListArray:
        """Token ids of each piece."""
        short = [b"" if len(piece) > LONG else piece for piece in pieces]
        length = np.fromiter(map(len, short), np.int32, len(short))
        first = np.repeat(np.cumsum(length) - length, length)
        self.db.register("letters", pa.table({
            "word": np.repeat(np.arange(len(short), dtype=np.int32), length),
            "pos": (np.arange(len(first)) - first).astype(np.int32),
            "token": self.byte[np.frombuffer(b"".join(short), np.uint8)]}))
        found = self.db.sql(ENCODE).to_arrow_table()
        word, ids = found["word"].combine_chunks(), found["ids"].combine_chunks()
        long = [i for i, piece in enumerate(pieces) if len(piece) > LONG]
        if long:
            word = pa.concat_arrays([word, pa.array(long, pa.int32())])
            ids = pa.concat_arrays([ids, pa.array([self._merge_long(pieces[i]) for i in long], ids.type)])
        return ids.take(pc.sort_indices(word))

    def decode_sequences(self, sequences: pa.ListArray) -> list[bytes]:
        """The bytes that each sequence of ids stands for."""
        self.db.register("sequences", pa.table({"word": np.arange(len(sequences), dtype=np.int32), "ids": sequences}))
        found = self.db.sql(DECODE).to_arrow_table()
        out = [b""] * len(sequences)
        for i, text in zip(found["word"].to_pylist(), found["hex"].to_pylist()):
            out[i] = bytes.fromhex(text)
        return out

    def _merge_long(self, piece: bytes) -> list[int]:
        """The same merges for one long piece, next pair by a heap."""
        parts: list = [bytes([b]) for b in piece]
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        heap: list[tuple[int, int, bytes]] = []

        def offer(i: int) -> None:
            if i >= 0 and after[i] < len(parts) and (pair := parts[i] + parts[after[i]]) in self.ranks:
                heapq.heappush(heap, (self.ranks[pair], i, pair))

        for i in range(len(parts)):
            offer(i)
        while heap:
            _, i, pair = heapq.heappop(heap)
            if parts[i] is None or after[i] >= len(parts) or parts[i] + parts[after[i]] != pair:
                continue
            gone = after[i]
            parts[i], parts[gone], after[i] = pair, None, after[gone]
            if after[i] < len(parts):
                before[after[i]] = i
            offer(i)
            offer(before[i])
        return [self.ranks[p] for p in parts if p is not None]

    def close(self) -> None:
        self.db.close()
        self.cache, self.older = {}, {}

    def round_trip(self, texts: list[str]) -> Iterator[tuple[bytes, bytes]]:
        """Per text its ids, as little-endian 32-bit integers, and the bytes decoded from them."""
        split = [self.split(text) for text in texts]
        if len(self.cache) > self.cache_size:
            self.cache, self.older = {}, self.cache
        new = set().union(*split) - self.cache.keys()
        self.cache.update((piece, self.older[piece]) for piece in new & self.older.keys())
        new = list(new - self.cache.keys())
        for at in range(0, len(new), BLOCK):
            block = new[at:at + BLOCK]
            ids = self.encode_pieces([piece.encode() for piece in block])
            self.cache.update(zip(block, zip(packed_ids(ids), self.decode_sequences(ids))))
        for pieces in split:
            found = [self.cache[piece] for piece in pieces]
            yield b"".join([ids for ids, _ in found]), b"".join([text for _, text in found])


_CODECS: dict[tuple[str, str], Codec] = {}


def shared_ranks(spark: SparkSession, path: str) -> Broadcast[tuple[str, dict[bytes, int]]]:
    """The ranks for all workers, with a digest of all of them."""
    ranks = read_ranks(path)
    return spark.sparkContext.broadcast((hashlib.sha256(repr(sorted(ranks.items())).encode()).hexdigest(), ranks))


def codec(digest: str, ranks: dict[bytes, int], pattern: str) -> Codec:
    """This worker process's codec for the ranks with this digest."""
    if (digest, pattern) not in _CODECS:
        _CODECS[digest, pattern] = Codec(ranks, pattern)
    return _CODECS[digest, pattern]


def _slices(texts: Iterable[str | None], chars: int = 4_000_000) -> Iterator[list[str]]:
    """The texts in lists of about `chars` characters; null is ''."""
    part, size = [], 0
    for text in texts:
        part.append(text or "")
        size += len(part[-1])
        if size >= chars:
            yield part
            part, size = [], 0
    yield part


def encode(docs: DataFrame, ranks_path: str, *, text: str = "text", pattern: str = PATTERN, keep: bool = True) -> DataFrame:
    """`docs` with `ids`, the token ids of `text`, and `decoded`, the bytes they decode to.

    ids holds little-endian 32-bit integers. Null and empty texts have no ids. Special tokens are
    ordinary text. Columns of `docs` named ids or decoded are replaced. With keep=False
    workers remember fewer pieces and give their memory back after each task, for jobs that need it
    for other steps.
    """
    shared = shared_ranks(docs.sparkSession, ranks_path)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(*shared.value, pattern) if keep else Codec(shared.value[1], pattern, SMALL_CACHE)
        for batch in batches:
            at = 0
            for texts in _slices((x.as_py() for x in packed_column(batch["row"], text)), 4_000_000 if keep else 1_000_000):
                columns = [pa.array(x, pa.binary()) for x in list(zip(*own.round_trip(texts))) or [[], []]]
                yield pa.RecordBatch.from_arrays([batch["row"][at:at + len(texts)], *columns], ["row", "ids", "decoded"])
                at += len(texts)
        if not keep:
            own.close()
            pa.default_memory_pool().release_unused()

    rows = docs.select(packed(docs).alias("row"))
    rows = rows.mapInArrow(run, f"row {rows.schema['row'].dataType.simpleString()}, ids binary, decoded binary")
    return with_result(rows, docs, "row", ids=F.col("ids"), decoded=F.col("decoded"))


def decode(rows: DataFrame, ranks_path: str, *, ids: str = "ids") -> DataFrame:
    """`rows` with `decoded`: the bytes that packed token ids stand for; null for null."""
    shared = shared_ranks(rows.sparkSession, ranks_path)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(*shared.value, PATTERN)
        for batch in batches:
            packed = batch["ids"].to_pylist()
            sequences = pa.array([np.frombuffer(p or b"", "<u4").astype(np.int32) for p in packed], pa.list_(pa.int32()))
            texts = own.decode_sequences(sequences)
            decoded = pa.array([None if p is None else t for p, t in zip(packed, texts)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch["row"], decoded], ["row", "decoded"])

    inner = rows.select(packed(rows).alias("row"), F.col(ids).alias("ids"))
    inner = inner.mapInArrow(run, f"row {inner.schema['row'].dataType.simpleString()}, decoded binary")
    return with_result(inner, rows, "row", decoded=F.col("decoded"))
