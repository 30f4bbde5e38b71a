"""Find secrets in texts: by patterns, and by how random a string's characters are.

Two Markov models of neighbouring characters, one of random strings and one of ordinary
words and identifiers, are compared by their log-likelihood ratio. The counts behind them are
gathered by Spark from labelled strings, so only two small matrices reach the driver.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyroom.llm.common import packed, with_result

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
#: What may be a secret without a telling name, if its characters look random.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
WORD = re.compile(r"[A-Za-z0-9_-]{4,}")
KINDS = ["assign", "access", "hex", "random"]
CHARACTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-."
_INDEX = {c: i for i, c in enumerate(CHARACTERS)}

Span = tuple[int, int, int]  # start, number of the kind, end


def known_secrets(text: str) -> list[Span]:
    """Spans that the patterns find, by start and kind."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def labelled_strings(text: str) -> Iterator[tuple[bool, str]]:
    """Strings of a text with whether they are secrets: the patterns' finds, and all other words."""
    at = 0
    for start, kind, end in [*known_secrets(text), (len(text), 0, len(text))]:
        yield from ((False, m[0]) for m in WORD.finditer(text, at, max(at, start)))
        if end > start:
            yield True, ASSIGN.match(text, start)[2] if kind == 0 else text[start:end]
        at = max(at, end)


def train_model(samples: DataFrame) -> np.ndarray:
    """Log-likelihood ratio of each pair of neighbouring characters, from rows (secret, string)."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs: Counter = Counter()
        for batch in batches:
            for secret, string in zip(batch["secret"].to_pylist(), batch["string"].to_pylist()):
                pairs.update((bool(secret), a, b) for a, b in zip(string or "", (string or "")[1:]) if a in _INDEX and b in _INDEX)
        yield pa.RecordBatch.from_pylist([{"secret": s, "a": _INDEX[a], "b": _INDEX[b], "n": n} for (s, a, b), n in pairs.items()],
                                         pa.schema([("secret", pa.bool_()), ("a", pa.int32()), ("b", pa.int32()), ("n", pa.int64())]))

    counts = np.zeros((2, len(CHARACTERS), len(CHARACTERS)))
    found = samples.select("secret", "string").mapInArrow(count, "secret boolean, a int, b int, n bigint")
    for secret, a, b, n in found.groupBy("secret", "a", "b").agg(F.sum("n")).collect():  # at most two squared alphabets
        counts[int(secret), a, b] += n
    single = counts.sum(1, keepdims=True) + 0.5  # how often each character occurs at all, for pairs seldom seen
    counts += 5 * single / single.sum(2, keepdims=True)
    ordinary, random = np.log(counts / counts.sum(2, keepdims=True))
    return random - ordinary


def labelled_samples(docs: DataFrame, *, text: str, doc_id: str, size: int) -> DataFrame:
    """(secret, string) from about `size` documents, chosen by a hash of their id."""

    def label(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [pair for t in batch["text"].to_pylist() for pair in labelled_strings(t or "")]
            yield pa.RecordBatch.from_arrays([pa.array([s for s, _ in rows], pa.bool_()), pa.array([x for _, x in rows], pa.string())],
                                             ["secret", "string"])

    share = min(1.0, size / max(1, docs.count()))
    chosen = docs.where(F.pmod(F.xxhash64(doc_id), F.lit(1_000_000)) < int(share * 1_000_000) + 1)
    return chosen.select(F.col(text).alias("text")).mapInArrow(label, "secret boolean, string string")


def _random_strings(text: str, taken: list[Span], model: np.ndarray, threshold: float) -> Iterator[Span]:
    for m in CANDIDATE.finditer(text):
        code = [_INDEX[c] for c in m[0]]
        if model[code[:-1], code[1:]].mean() > threshold and not any(s < m.end() and m.start() < e for s, _, e in taken):
            yield m.start(), 3, m.end()


def scan(docs: DataFrame, model: np.ndarray, *, text: str = "text", threshold: float = 1.0) -> DataFrame:
    """`docs` with `secrets`: an array of (kind, start, end) in code points, by start.

    Kinds are assign, access and hex, found by pattern, and random: other strings of 16 or more
    characters whose mean log-likelihood ratio is above `threshold`. Null text holds none. A
    column of `docs` named secrets is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for t in batch["text"].to_pylist():
                known = known_secrets(t or "")
                spans = sorted([*known, *_random_strings(t or "", known, shared.value, threshold)])
                out.append([{"kind": KINDS[k], "start": start, "end": end} for start, k, end in spans])
            yield pa.RecordBatch.from_arrays([batch["row"], pa.array(out, kind)], ["row", "secrets"])

    rows = docs.select(packed(docs).alias("row"), F.col(text).alias("text"))
    rows = rows.mapInArrow(find, f"row {rows.schema['row'].dataType.simpleString()}, secrets array<struct<kind:string,start:bigint,end:bigint>>")
    return with_result(rows, docs, "row", secrets=F.col("secrets"))
