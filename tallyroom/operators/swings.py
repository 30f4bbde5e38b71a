"""Who gained and who leads, from one snapshot of the count to the next.

Shares and leads compare all candidates of a booth or area, so a change of one candidate's count
needs the others' counts as they stood then. `states_at_changes` fills them in. It deals a
group's snapshots into blocks, each of which starts from the counts at the end of those before,
so a booth with thousands of changes is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyroom.operators.history import BOOTH
from tallyroom.operators.numbering import block_number, with_previous, with_running_sums
from tallyroom.operators.sizing import broadcast_if_small

AREA = ["election", "area_id"]


def states_at_changes(changes: DataFrame, group: list[str], member: str, value: Column) -> DataFrame:
    """Every member's state after and before each change in its group: group, idx, member, after, before.

    changes: one row per group, member and idx (whole numbers) at which the member's `value`
    changed. A state is a struct of that value, null as long as the member has none.
    """
    block = [*group, "_block"]
    dealt = changes.select(*group, member, "idx", F.struct(value.alias("value")).alias("new"), block_number("idx").alias("_block"))
    ends = dealt.groupBy(*block, member).agg(F.max_by("new", "idx").alias("end"))
    earlier = Window.partitionBy(*group, member).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (ends.select(*group, member).distinct().join(ends.select(*block).distinct(), group)
              .join(ends, [*block, member], "left")
              .select(*block, member, F.last("end", ignorenulls=True).over(earlier).alias("start")))
    so_far = Window.partitionBy(*block, member).orderBy("idx").rowsBetween(Window.unboundedPreceding, 0)
    cells = (dealt.select(*block, "idx").distinct().join(starts, block)
             .join(dealt, [*block, member, "idx"], "left")
             .withColumn("after", F.coalesce(F.last("new", ignorenulls=True).over(so_far), "start")))
    inside = Window.partitionBy(*block, member).orderBy("idx")
    is_first = F.row_number().over(inside) == 1
    return cells.select(*group, "idx", member, "after",
                        F.when(is_first, F.col("start")).otherwise(F.lag("after").over(inside)).alias("before"))


def booth_swings(changes: DataFrame, snaps: DataFrame) -> DataFrame:
    """Changes of candidates' two-candidate-preferred shares at their booths, per snapshot.

    changes: as count_changes gives them; snaps: as snapshot_indexes gives them. A share is the
    candidate's votes by the booth's, and there is none without votes. A row stands for a
    candidate with a share before and after the snapshot where the two differ as exact fractions.
    """
    tcp = changes.where("vote_type = 2")
    states = states_at_changes(tcp, BOOTH, "candidate_id", F.col("votes"))
    point = Window.partitionBy(*BOOTH, "idx")
    votes, before = F.col("after.value"), F.col("before.value")
    states = (states.select(*BOOTH, "candidate_id", "idx", votes.alias("votes"), before.alias("old_votes"),
                            F.sum(votes).over(point).alias("total"), F.sum(before).over(point).alias("old_total"))
              .where("idx > 0 AND total > 0 AND old_total > 0"))
    wide = "decimal(19,0)"  # exact products of any two sums
    moved = states.where(F.col("votes").cast(wide) * F.col("old_total").cast(wide)
                         != F.col("old_votes").cast(wide) * F.col("total").cast(wide))
    names = tcp.groupBy(*BOOTH, "candidate_id").agg(*[F.first(c).alias(c) for c in ("area", "booth_name", "ballot_name", "party")])
    share, share_before = F.col("votes") / F.col("total"), F.col("old_votes") / F.col("old_total")
    return (moved.join(names, [*BOOTH, "candidate_id"]).join(broadcast_if_small(snaps), ["election", "idx"])
            .select("election", "sync", "area_id", "area", "booth_id", "booth_name", F.col("candidate_id").alias("ballot_position"),
                    "ballot_name", "party", share_before.alias("share_before"), share.alias("share"),
                    (share - share_before).alias("swing")))


def changes_of_lead(changes: DataFrame, snaps: DataFrame) -> DataFrame:
    """Snapshots after which another candidate than before leads an area.

    changes and snaps as for booth_swings. A candidate with at least one count has the sum of
    their counts; the highest sum leads, in a tie the lower ballot position. While nobody has a
    count nobody leads, and whoever led last is still who a new leader is compared with.
    """
    candidate = [*AREA, "candidate_id"]
    before = F.when(F.col("has_prev"), F.col("prev_votes"))
    steps = changes.where("vote_type = 2").groupBy(*candidate, "idx").agg(
        F.sum(F.coalesce("votes", F.lit(0)) - F.coalesce(before, F.lit(0))).alias("votes"),
        F.sum(F.col("votes").isNotNull().cast("int") - before.isNotNull().cast("int")).alias("counts"),
        *[F.first(c).alias(c) for c in ("area", "ballot_name", "party")])
    sums = with_running_sums(steps, candidate, "idx", ["votes", "counts"], "next")
    states = states_at_changes(sums, AREA, "candidate_id", F.when(F.col("counts") > 0, F.col("votes")))
    rank = F.when(F.col("after.value").isNotNull(), F.struct((-F.col("after.value")).alias("down"), "candidate_id"))
    # One entry per candidate on the ballot, so a list per area and snapshot stays short.
    leaders = (states.groupBy(*AREA, "idx").agg(F.sort_array(F.collect_list(rank)).alias("ranked"))
               .where(F.size("ranked") > 0)
               .select(*AREA, "idx", F.get("ranked", F.lit(0))["candidate_id"].alias("candidate_id"),
                       (F.get("ranked", F.lit(1))["down"] - F.get("ranked", F.lit(0))["down"]).alias("margin")))
    new = with_previous(leaders, AREA, "idx", ["candidate_id"]).where(
        "idx > 0 AND (NOT has_prev OR candidate_id <> prev_candidate_id)")
    names = steps.groupBy(*candidate).agg(*[F.first(c).alias(c) for c in ("area", "ballot_name", "party")])
    earlier = names.select(*AREA, F.col("candidate_id").alias("prev_candidate_id"), F.col("ballot_name").alias("previous_leader"))
    return (new.join(names, candidate).join(earlier, [*AREA, "prev_candidate_id"], "left")
            .join(broadcast_if_small(snaps), ["election", "idx"])
            .select("election", "sync", "area_id", "area", F.col("candidate_id").alias("ballot_position"),
                    F.col("ballot_name").alias("leader"), "party", "margin",
                    F.col("prev_candidate_id").alias("previous_position"), "previous_leader"))
