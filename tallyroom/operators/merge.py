"""Merging snapshot votes into the stored results (last write wins).

Writes apply per election in arrival order (the sync order) and, within a
snapshot, in document position order; every snapshot write follows the stored
rows whatever their sync. A write sets votes (null included) and sync;
last_update keeps the stored value of an existing key and is the run clock
for a new key. Nothing is deleted.

The merge is one aggregation on the result key with max_by, which Spark
combines map-side before the shuffle, so a key written by many snapshots
costs one row per task, not one per write.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyroom.operators.numbering import with_previous
from tallyroom.schemas import RESULT_KEY


# Taken from a stored row's sync, so that it comes before every write.
_BEFORE_WRITES = 2**62


def write_order(sync: str = "sync", position: str = "position") -> Column:
    """One whole number that orders writes by sync, then by position."""
    return F.shiftleft(F.col(sync).cast("bigint"), 31) + F.col(position)


def merge_results(stored: DataFrame, writes: DataFrame, now: dt.datetime) -> DataFrame:
    """Stored results with writes applied; one row per key.

    writes: RESULT_KEY, votes, position and the sync of the snapshot they come from.
    """
    # Numbers alone are aggregated, which Spark does in a hash table: a task needs memory for its
    # distinct keys, not for all its writes. Stored rows get negative orders, as any write follows them.
    kept = stored.select(*RESULT_KEY, "votes", "last_update", F.coalesce(F.col("sync") - _BEFORE_WRITES, F.lit(-2**63)).alias("_order"))
    written = writes.select(*RESULT_KEY, "votes", F.lit(None).cast("timestamp").alias("last_update"), write_order().alias("_order"))
    order = F.col("_order")
    sync = F.when(order >= 0, F.shiftright(order, 31)).when(order > -2**63, order + _BEFORE_WRITES)
    return (kept.unionByName(written).groupBy(*RESULT_KEY)
            .agg(F.max_by("votes", order).alias("votes"), F.max("last_update").alias("_stored"), F.max(order).alias("_order"))
            .select(*RESULT_KEY, "votes", F.coalesce("_stored", F.lit(now).cast("timestamp")).alias("last_update"), sync.alias("sync")))


def count_revisions(stored: DataFrame, writes: DataFrame) -> DataFrame:
    """Every write that changes a key's count, with the value it replaced.

    writes as for merge_results. The value replaced is the stored one or that of the key's
    previous write; a write to a new key gives no row; null differs from any number.
    """
    columns = [*RESULT_KEY, "position", "sync", "votes"]
    kept = stored.select(*RESULT_KEY, F.lit(0).alias("position"), F.lit(-1).cast("bigint").alias("sync"), "votes").distinct()
    states = kept.unionByName(writes.select(*columns)).withColumn("_order", write_order())
    changed = with_previous(states, RESULT_KEY, "_order", ["votes"]).where(
        "sync >= 0 AND has_prev AND NOT votes <=> prev_votes")
    return changed.select(*RESULT_KEY, "position", "sync", F.col("prev_votes").alias("old_votes"),
                          F.col("votes").alias("new_votes"),
                          F.coalesce(F.col("votes") < F.col("prev_votes"), F.lit(False)).alias("decreased"))
