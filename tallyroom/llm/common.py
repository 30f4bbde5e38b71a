"""Helpers shared by the corpus operators: shared storage, word hashes and row packing."""

from __future__ import annotations

import uuid

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def shared_folder(spark: SparkSession) -> str:
    """A new path in the folder that all executors share.

    That is `spark.checkpoint.dir`, else the session's checkpoint folder, else the warehouse.
    """
    base = (spark.conf.get("spark.checkpoint.dir", None)
            or spark.sparkContext.getCheckpointDir()
            or spark.conf.get("spark.sql.warehouse.dir"))
    return f"{base.rstrip('/')}/corpus-{uuid.uuid4().hex}"


def stored(df: DataFrame, *partition_by: str) -> DataFrame:
    """Write `df` to shared storage and read it back, which cuts its lineage."""
    path = shared_folder(df.sparkSession)
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and leave every other letter as it is."""
    return F.translate(text, UPPER, LOWER)


def packed(df: DataFrame) -> Column:
    """All columns of `df` as one struct, so that working columns can't clash with them."""
    return F.struct(*[df[f"`{c}`"] for c in df.columns])


def packed_column(rows: pa.StructArray, name: str) -> pa.Array:
    """One column of packed rows, so that it needn't be sent to Python beside them; case may differ."""
    names = [field.name for field in rows.type]
    return rows.field(names.index(name) if name in names else [n.lower() for n in names].index(name.lower()))


def with_result(rows: DataFrame, source: DataFrame, row: str, **results: Column) -> DataFrame:
    """Unpack `row` into the columns of `source` and set `results`, in place where names match."""
    lower = {name.lower(): name for name in results}
    out = [results[lower.pop(c.lower())].alias(c) if c.lower() in lower
           else F.col(row).getField(c).alias(c) for c in source.columns]
    return rows.select(*out, *[results[name].alias(name) for name in lower.values()])


def shifted(array: Column, by: int) -> tuple[Column, Column]:
    """`array` without its last `by` items, and without its first `by` items."""
    n = F.greatest(F.size(array) - by, F.lit(0))
    return F.slice(array, 1, n), F.slice(array, 1 + by, n)


def rolling(df: DataFrame, source: str, out: str, width: int, combine) -> DataFrame:
    """Add `out`: `combine` over every `width` neighbours of the array `source`, by doubling.

    Works for functions that may see an item twice (a minimum, or a hash of overlapping
    parts). Each doubling is a column of its own, so that Spark computes it once.
    """
    have, current = 1, source
    while have < width:
        step = min(have, width - have)
        have, last = have + step, current
        current = out if have == width else f"{out}_{have}"
        df = df.withColumn(current, F.zip_with(*shifted(F.col(last), step), lambda a, b: combine(a, b)))
    return df if width > 1 else df.withColumn(out, F.col(source))
