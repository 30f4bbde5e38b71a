"""Which snapshot each election's dimension tables come from.

Rule: per election and dimension, the last accepted snapshot in arrival
(sync) order whose rows of that dimension have no error-level constraint
violation. Rows of earlier snapshots are not kept; an election with no such
snapshot has no rows (a stored table keeps its earlier version instead).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyroom.config import VOTE_TYPES
from tallyroom.operators.constraints import TABLE_KEYS, is_clean
from tallyroom.schemas import STORED_TABLES


def chosen_snapshots(accepted: DataFrame) -> DataFrame:
    """(election, table_name, path): the snapshot that each dimension table is rebuilt from."""
    # Only numbers are aggregated: for texts Spark would sort the snapshots with all that they hold.
    newest = accepted.groupBy("election").agg(*[
        F.max(F.when(is_clean(table), F.col("sync"))).alias(table) for table in TABLE_KEYS])
    pairs = F.array(*[F.struct(F.lit(table).alias("table_name"), F.col(table).alias("sync")) for table in TABLE_KEYS])
    paths = accepted.select("election", "sync", "path").distinct()
    return newest.select("election", F.inline(pairs)).join(paths, ["election", "sync"]).select("election", "table_name", "path")


def vote_types(spark) -> DataFrame:
    """The two vote types: 1 primary, 2 tcp."""
    return spark.createDataFrame(list(VOTE_TYPES), "vote_type int, type string, description string")


def stored_layout(rows: DataFrame, table: str) -> DataFrame:
    """`rows` in the layout of the stored `table`; columns that no feed fills are typed nulls."""
    return rows.select(*[F.col(f.name) if f.name in rows.columns else F.lit(None).cast(f.dataType).alias(f.name)
                         for f in STORED_TABLES[table]])
