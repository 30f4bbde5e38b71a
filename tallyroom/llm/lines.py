"""Drop lines that an earlier document already holds, by levelled sorted runs of line hashes.

Documents arrive in batches, in order of their ids. The hashes of all lines seen so far lie
in sorted runs in shared storage. A new batch is anti-joined with the runs: what none of
them holds is new, stays in the first document that has it, and becomes a run of its own.
When a level has `fan_in` runs, they are merged into one run of the next level.
Everything is DataFrame functions: no Python runs on the executors.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyroom.llm.common import ascii_lower, packed, shared_folder, stored, with_result

BLANKS = " \t\n\x0b\x0c\r"
#: Two hashes with different seeds: 128 bits, so that no two lines of a corpus collide.
HASH = ["h1", "h2"]


def line_key(line: Column) -> Column:
    """What two lines must share to be equal: the text without outer blanks, A-Z lower-cased."""
    return ascii_lower(F.btrim(line, F.lit(BLANKS)))


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


@dataclass
class LineRuns:
    """The sorted runs, by level. `levels[n]` lists the Parquet folders of level n, oldest first."""

    spark: SparkSession
    fan_in: int = 2
    levels: list[list[str]] = field(default_factory=list)

    def _read(self, path: str) -> DataFrame:
        return self.spark.read.schema("h1 bigint, h2 bigint").parquet(path)

    def _write(self, keys: DataFrame, level: int) -> None:
        path = shared_folder(self.spark)
        keys.select(*HASH).sortWithinPartitions(*HASH).write.parquet(path)
        while len(self.levels) <= level:
            self.levels.append([])
        self.levels[level].append(path)
        if len(self.levels[level]) >= self.fan_in:
            runs, self.levels[level] = self.levels[level], []
            merged = reduce(DataFrame.unionByName, map(self._read, runs))
            self._write(merged.repartition(*HASH), level + 1)

    def add(self, batch: DataFrame, last: bool = False) -> DataFrame:
        """Take in a batch of (h1, h2, id) and return its new keys, each with the first id.

        Later batches must have larger ids. The `last` batch leaves no run, as none would read it.
        """
        new = batch.groupBy(*HASH).agg(F.min("id").alias("id"))
        for path in (p for level in reversed(self.levels) for p in level):
            new = new.join(self._read(path), HASH, "left_anti")
        new = stored(new)
        if not last:
            self._write(new, 0)
        return new


def repeated_lines(docs: DataFrame, *, doc_id: str, text: str, min_chars: int, batches: int, fan_in: int) -> DataFrame:
    """Per id with lines to drop: `gone`, the first hashes of those lines."""
    key = line_key(F.col("line"))
    edges = docs.select(F.percentile_approx(doc_id, [i / batches for i in range(1, batches)], 1000)).first()[0] if batches > 1 else []
    batch = sum((F.when(F.col("id") > edge, 1).otherwise(0) for edge in edges or []), F.lit(0))
    keys = (docs.where(F.col(doc_id).isNotNull()).select(F.col(doc_id).alias("id"), F.explode(_lines(F.col(text))).alias("line"))
            .select("id", key.alias("key")).where(F.char_length("key") >= min_chars)
            .select("id", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"), batch.alias("batch")))
    keys = stored(keys, "batch")
    runs, gone = LineRuns(docs.sparkSession, fan_in), []
    for n in range(len(edges or []) + 1):
        part = keys.where(F.col("batch") == n).select("id", *HASH)
        # by hash and id together, a line that half of all documents hold is spread over all tasks
        gone.append(part.join(runs.add(part, n == len(edges or [])), [*HASH, "id"], "left_anti"))
    return reduce(DataFrame.unionByName, gone).groupBy("id").agg(F.collect_set("h1").alias("gone"))


def dedup_lines(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", min_chars: int = 10,
                batches: int = 4, fan_in: int = 2) -> DataFrame:
    """`docs` with repeated lines taken out of `text`, and columns n_lines and n_dropped.

    A line of at least `min_chars` characters (outer blanks aside) that several documents hold
    stays only in the one with the smallest id, there as often as it occurs. Null text counts
    as one empty line and becomes ''. Rows that repeat an id are one document. Rows without an
    id keep all lines. Columns of `docs` named n_lines or n_dropped are replaced.
    """
    gone = repeated_lines(docs, doc_id=doc_id, text=text, min_chars=min_chars, batches=batches, fan_in=fan_in)
    rows = docs.select(packed(docs).alias("row"), F.col(doc_id).alias("key_id")).join(
        gone, F.col("key_id") == gone["id"], "left")
    rows = rows.select("row", _lines(F.col("row").getField(text)).alias("lines"), "gone")

    def stays(line: Column) -> Column:
        key = line_key(line)
        return (F.char_length(key) < min_chars) | ~F.array_contains("gone", F.xxhash64(key))

    rows = rows.select("row", F.size("lines").cast("long").alias("n"),
                       F.when(F.col("gone").isNull(), F.col("lines")).otherwise(F.filter("lines", stays)).alias("kept"))
    return with_result(rows, docs, "row", **{
        text: F.array_join("kept", "\n"), "n_lines": F.col("n"), "n_dropped": F.col("n") - F.size("kept")})
