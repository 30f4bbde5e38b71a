"""Find benchmark passages in documents by winnowed fingerprints.

Of every `window` consecutive words, the smallest hash of `gram` consecutive words is the
window's fingerprint. Equal windows have equal fingerprints, so a join on fingerprints
misses no shared window; each match is then extended to the whole windows it stands for.
Everything is DataFrame functions: no Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyroom.llm.common import ascii_lower, packed, rolling, shifted, with_result

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Benchmark windows up to this number are sent to every executor (about 50 bytes each).
BROADCAST_WINDOWS = 500_000


def word_hashes(text: Column) -> Column:
    """Hashes of the text's words: runs of digits, letters and characters beyond ASCII."""
    words = F.array_remove(F.split(ascii_lower(F.coalesce(text, F.lit(""))), SEPARATORS), "")
    return F.transform(words, lambda w: F.xxhash64(w))


def _windows(df: DataFrame, size: int, gram: int) -> DataFrame:
    """Add `w_<size>` (a hash of every window of `size` words) and `f_<size>` (its fingerprint)."""
    gram = min(gram, size)
    df = rolling(df, "hashes", f"g_{size}", gram, F.xxhash64)
    df = rolling(df, f"g_{size}", f"f_{size}", size - gram + 1, F.least)
    a, b = f"g_{size}", size - gram
    if b == 0:
        return df.withColumn(f"w_{size}", F.col(a))
    if b > gram:
        return rolling(df, "hashes", f"w_{size}", size, F.xxhash64)
    return df.withColumn(f"w_{size}", F.zip_with(*shifted(F.col(a), b), lambda x, y: F.xxhash64(x, y)))


def _runs(size: int) -> Column:
    """Neighbouring windows with one fingerprint as one entry: fingerprint, start, windows."""
    f, w = F.col(f"f_{size}"), F.col(f"w_{size}")
    starts = F.filter(F.when(F.size(f) > 0, F.sequence(F.lit(1), F.size(f))).otherwise(F.array().cast("array<int>")),
                      lambda i: (i == 1) | (F.get(f, i - 1) != F.get(f, i - 2)))
    ends = F.concat(F.slice(starts, 2, F.greatest(F.size(starts) - 1, F.lit(0))), F.array(F.size(f) + 1))
    return F.zip_with(starts, F.slice(ends, 1, F.size(starts)), lambda a, b: F.struct(
        F.lit(size).alias("size"), F.get(f, a - 1).alias("print"), a.alias("start"), F.slice(w, a, b - a).alias("windows")))


def benchmark_windows(benchmark: DataFrame, item_id: str, text: str, window: int, gram: int) -> tuple[DataFrame, list[int]]:
    """One row per window of each item, and the window sizes that occur.

    An item with fewer words than `window` is one window. Items without words or id have none.
    """
    items = (benchmark.select(F.col(item_id).cast("string").alias("item"), word_hashes(F.col(text)).alias("hashes"))
             .where(F.col("item").isNotNull() & (F.size("hashes") > 0))
             .withColumn("words", F.least(F.size("hashes"), F.lit(window))))
    sizes = sorted(r[0] for r in items.select("words").distinct().collect())  # at most `window` rows
    found = None
    for size in sizes:
        part = (_windows(items.where(F.col("words") == size), size, gram)
                .select("item", F.explode(F.arrays_zip(F.col(f"f_{size}").alias("f"), F.col(f"w_{size}").alias("w"))).alias("x"))
                .select(F.lit(size).alias("b_size"), F.col("x.f").alias("b_print"), F.col("x.w").alias("b_window"), "item")
                .distinct())
        found = part if found is None else found.unionByName(part)
    return found, sizes


def _covered(spans: Column) -> Column:
    """Number of positions that lie in one of the `spans` (from, to), sorted by from."""
    start = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n"))
    return F.aggregate(spans, start, lambda acc, s: F.struct(
        F.greatest(acc["end"], s["to"]).alias("end"),
        (acc["n"] + F.greatest(s["to"] - F.greatest(acc["end"], s["from"]), F.lit(0))).alias("n")),
        lambda acc: acc["n"])


def _text_key(text: Column) -> list[Column]:
    """Two hashes with different seeds: 128 bits, so that no two texts of one id collide."""
    return [F.xxhash64(text).alias("t1"), F.xxhash64(F.lit(1), text).alias("t2")]


def _judged(docs: DataFrame, benchmark: DataFrame, *, doc_id: str = "doc_id", text: str = "text",
            item_id: str = "item_id", item_text: str = "text", window: int = 13, gram: int = 8,
            per_cent: int = 5) -> DataFrame:
    """Per id and text (id, t1, t2): n_words, n_hit, items and contaminated."""
    key = ["id", "t1", "t2"]
    windows, sizes = benchmark_windows(benchmark, item_id, item_text, window, gram)
    words = docs.select(F.col(doc_id).alias("id"), *_text_key(F.col(text)), word_hashes(F.col(text)).alias("hashes"))
    total = F.size("hashes").alias("n_words")
    if windows is None:
        hits = words.select(*key, total, F.lit(None).cast("string").alias("item"),
                            F.lit(None).cast("array<struct<from:int,to:int>>").alias("spans"))
    else:
        for size in sizes:
            words = _windows(words, size, gram)
        # one entry without windows keeps each document in the result; its random fingerprint spreads these rows
        alone = F.array(F.struct(F.lit(0).alias("size"), F.xxhash64(*key).alias("print"), F.lit(0).alias("start"),
                                 F.array().cast("array<bigint>").alias("windows")))
        runs = words.select(*key, total, F.explode(F.concat(alone, *[_runs(size) for size in sizes])).alias("run"))
        runs = runs.select(*key, "n_words", "run.*")
        if windows.count() <= BROADCAST_WINDOWS:
            windows = F.broadcast(windows)
        same = ((F.col("print") == F.col("b_print")) & (F.col("size") == F.col("b_size"))
                & F.array_contains("windows", F.col("b_window")))
        at = F.filter(F.transform("windows", lambda w, i: F.when(w == F.col("b_window"), F.struct(
            (F.col("start") + i).alias("from"), (F.col("start") + i + F.col("size")).alias("to")))), lambda s: s.isNotNull())
        hits = (runs.join(windows, same, "left").where((F.col("size") == 0) | F.col("item").isNotNull())
                .select(*key, "n_words", "item", F.when(F.col("item").isNotNull(), at).alias("spans")))
    found = hits.groupBy(*key).agg(
        F.max("n_words").cast("long").alias("n_words"),
        F.array_sort(F.flatten(F.collect_set("spans"))).alias("spans"),
        F.array_sort(F.collect_set("item")).alias("items"))
    found = found.select(*key, "n_words", _covered(F.col("spans")).alias("n_hit"), "items")
    return found.withColumn("contaminated", (F.col("n_hit") > 0) & (100 * F.col("n_hit") >= per_cent * F.col("n_words")))


def find_contamination(docs: DataFrame, benchmark: DataFrame, *, doc_id: str = "doc_id", **options) -> DataFrame:
    """Per document: its id, n_words, n_hit, items (sorted ids) and contaminated.

    A word is hit when it lies in a window that also occurs in a benchmark item. A document
    is contaminated when at least `per_cent` of its words are hit. Documents without words
    are clean. Rows that share an id, or have none, are documents of their own if their texts
    differ; rows with the same id and text are one. For the options see `_judged`.
    """
    return _judged(docs, benchmark, doc_id=doc_id, **options).select(
        F.col("id").alias(doc_id), "n_words", "n_hit", "items", "contaminated")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, *, doc_id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """The rows of `docs` whose own text isn't contaminated, columns unchanged."""
    bad = (_judged(docs, benchmark, doc_id=doc_id, text=text, **options).where("contaminated")
           .select(F.col("id").alias("bad_id"), F.col("t1").alias("bad_t1"), F.col("t2").alias("bad_t2")))
    row = F.col("row")
    rows = docs.select(packed(docs).alias("row")).select("row", *_text_key(row.getField(text)))
    same = row.getField(doc_id).eqNullSafe(F.col("bad_id")) & (F.col("t1") == F.col("bad_t1")) & (F.col("t2") == F.col("bad_t2"))
    return with_result(rows.join(bad, same, "left_anti"), docs, "row")
