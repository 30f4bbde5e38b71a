"""Sync numbering and the sync ledger.

A sync is one ingestion of one snapshot. Within an election, archives are
numbered in arrival order (modification_time, then path) after the rows the
ledger already holds: sync = existing ledger rows + rank. It is a count, not
max(sync) + 1, so gaps in old numbers do not matter.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyroom.operators.numbering import number_within

ARRIVAL_ORDER = ["modification_time", "path"]


def ledger_counts(ledger: DataFrame) -> DataFrame:
    """Rows per election in the ledger: (election, ledger_rows)."""
    return ledger.groupBy("election").agg(F.count(F.lit(1)).alias("ledger_rows"))


def known_elections(elections: DataFrame, archives: DataFrame) -> DataFrame:
    """Elections named in the elections table or by a landed archive."""
    return elections.select("election").union(archives.select("election")).distinct()


def next_sync(ledger: DataFrame, elections: DataFrame, archives: DataFrame) -> DataFrame:
    """Next sync number per election: ledger rows plus one (1 when it has none)."""
    return (known_elections(elections, archives)
            .join(ledger_counts(ledger), "election", "left")
            .select("election", (F.coalesce("ledger_rows", F.lit(0)) + 1)
                    .cast("bigint").alias("next_sync")))


def number_archives(archives: DataFrame, ledger: DataFrame) -> DataFrame:
    """(election, path, modification_time, sync) for every archive, in arrival order."""
    ranked = number_within(archives.select("election", *ARRIVAL_ORDER), ["election"],
                           ARRIVAL_ORDER, "_rank")
    return (ranked.join(ledger_counts(ledger), "election", "left")
            .select("election", "path", "modification_time",
                    (F.coalesce("ledger_rows", F.lit(0)) + F.col("_rank"))
                    .cast("bigint").alias("sync")))


def ledger_rows(snapshots: DataFrame, now: dt.datetime) -> DataFrame:
    """One new ledger row per numbered archive: feed time (accepted only), load time and status."""
    return snapshots.select(
        "election", "path", "sync", F.when(F.col("accepted"), F.col("updated")).alias("updated"),
        F.lit(now).cast("timestamp").alias("loaded_at"),
        F.when(F.col("accepted"), F.lit("loaded")).otherwise(F.lit("rejected")).alias("status"))


# Reference SQL (DuckDB) for next_sync over tables elections, feed_archives, sync_ledger.
NEXT_SYNC_SQL = """
WITH named AS (SELECT election FROM elections UNION SELECT election FROM feed_archives)
SELECT n.election, CAST(count(l.election) + 1 AS BIGINT) AS next_sync
FROM named n LEFT JOIN sync_ledger l ON l.election = n.election
GROUP BY n.election
"""
