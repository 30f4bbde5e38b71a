"""The booth summary as it stood after every loaded snapshot.

Recomputing the merge once per snapshot costs snapshots x writes. Instead,
each result key's value is tracked as a timeline over the election's
accepted snapshots (index 1..m, 0 for the stored state); a key's change moves
each booth bucket's running (sum, non-null count) by a delta (a key's
previous value comes from the write before); a running sum over the booth's
change points gives its state, and each state is expanded
over the snapshot indexes until the booth's next change. The output is as
large as the answer and no larger.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyroom.config import SummaryParties
from tallyroom.functions.values import fold_code
from tallyroom.operators.numbering import number_within, with_previous, with_running_sums
from tallyroom.operators.sizing import broadcast_if_small
from tallyroom.schemas import RESULT_KEY
from tallyroom.staging import staged

BOOTH = ["election", "area_id", "booth_id"]


def _buckets(parties: SummaryParties) -> list[tuple[str, Column]]:
    party = fold_code(F.col("party"))
    fp = F.col("vote_type") == 1
    tcp = F.col("vote_type") == 2
    out = [(f"fp_{p.lower()}", fp & (party == p)) for p in parties.fp_parties]
    out.append(("fp_oth", fp & ~party.isin(*parties.fp_parties)))
    out.append(("fp_votes", fp))
    out += [(f"tcp_{p.lower()}", tcp & (party == p)) for p in parties.tcp_parties]
    out.append(("tcp_votes", tcp))
    return out


def snapshot_indexes(accepted: DataFrame) -> DataFrame:
    """(election, sync, idx): accepted snapshots counted from 1 in sync order, per election."""
    return staged(number_within(accepted.select("election", "sync"), ["election"], ["sync"], "idx"), "indexes")


def count_changes(stored: DataFrame, writes: DataFrame, snaps: DataFrame, label: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Every change of a labelled count: RESULT_KEY, idx, votes, prev_votes, has_prev and labels.

    idx is the snapshot that made the change, 0 for counts as stored before the first of them.
    writes: all_votes rows with sync; snaps: as snapshot_indexes gives them; label joins results
    with their labels and drops those without.
    """
    kept = stored.select(*RESULT_KEY, F.lit(0).cast("bigint").alias("idx"), F.lit(0).alias("position"), "votes").distinct()
    written = writes.join(broadcast_if_small(snaps), ["election", "sync"]).select(*kept.columns)
    # A snapshot's last write of a key counts. It is found in the order that also compares it with
    # the write before, so all writes are sent and sorted once.
    order = Window.partitionBy(*RESULT_KEY).orderBy("idx", "position")
    events = (kept.unionByName(written).withColumn("_next", F.lead("idx").over(order))
              .where("_next IS NULL OR _next <> idx").drop("position", "_next"))
    # Labels hang on the key alone, and far fewer rows need them once repeated counts are gone.
    return label(with_previous(events, RESULT_KEY, "idx", ["votes"])
                 .where(~F.col("has_prev") | ~F.col("votes").eqNullSafe(F.col("prev_votes"))))


def summary_history(changes: DataFrame, snaps: DataFrame, parties: SummaryParties = SummaryParties()) -> DataFrame:
    """Booth summary rows per (election, sync) of every snapshot in `snaps`, from count_changes."""
    last_idx = broadcast_if_small(snaps.groupBy("election").agg(F.max("idx").alias("m")))
    keyed = changes.withColumnRenamed("prev_votes", "_prev").withColumn("_first", ~F.col("has_prev"))
    deltas = []
    for name, cond in _buckets(parties):
        new_s = F.when(cond, F.coalesce("votes", F.lit(0))).otherwise(F.lit(0))
        new_n = F.when(cond, F.col("votes").isNotNull().cast("int")).otherwise(F.lit(1))
        old_s = F.when(F.col("_first"), F.lit(0)).otherwise(
            F.when(cond, F.coalesce("_prev", F.lit(0))).otherwise(F.lit(0)))
        old_n = F.when(F.col("_first"), F.lit(0)).otherwise(
            F.when(cond, F.col("_prev").isNotNull().cast("int")).otherwise(F.lit(1)))
        deltas += [F.sum(new_s - old_s).cast("bigint").alias(f"_s_{name}"),
                   F.sum(new_n - old_n).cast("bigint").alias(f"_n_{name}")]
    changes = keyed.groupBy(*BOOTH, "idx").agg(F.first("area").alias("area"),
                                               F.first("booth_name").alias("booth_name"), *deltas)

    names = [name for name, _ in _buckets(parties)]
    states = with_running_sums(changes, BOOTH, "idx", [f"_{kind}_{n}" for n in names for kind in "sn"], "_next")
    spans = (states.join(last_idx, "election")
             .withColumn("_from", F.greatest(F.col("idx"), F.lit(1)))
             .withColumn("_to", F.coalesce(F.col("_next") - 1, F.col("m")))
             .where(F.col("_from") <= F.col("_to"))
             .withColumn("idx", F.explode(F.sequence("_from", "_to"))))
    out = spans.join(broadcast_if_small(snaps.select("election", "idx", "sync")), ["election", "idx"])
    return out.select(
        "election", "sync", "area_id", "area", "booth_id", "booth_name",
        *[F.when(F.col(f"_n_{n}") > 0, F.col(f"_s_{n}")).alias(n) for n in names])
