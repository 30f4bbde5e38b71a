"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new path for `name` in the shared folder that `spark.checkpoint.dir` names."""
    base = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    return f"{base.rstrip('/')}/tallyroom/{name}-{uuid.uuid4().hex[:12]}"


# Rows in a row group of a table whose rows each hold a whole document. Spark reads thousands of
# rows of a group at once, which is gigabytes for documents.
DOCUMENTS_PER_GROUP = 16


def staged(df: DataFrame, name: str, group_rows: int | None = None) -> DataFrame:
    """Write `df` to shared storage and read it back.

    Several branches of a plan then read the stored rows, and of them only the columns they
    need, instead of each computing them anew; a lost executor costs a re-read. `group_rows`
    limits the rows of a row group, so that few large rows are read at a time.
    """
    path = shared_folder(df.sparkSession, name)
    writer = df.write if group_rows is None else df.write.option("parquet.block.row.count.limit", group_rows)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
