"""Compare stored results with what the newest feed document of each election says."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyroom.operators import flatten as FL
from tallyroom.operators.sizing import broadcast_if_small
from tallyroom.schemas import RESULT_KEY


def newest_documents(accepted: DataFrame) -> DataFrame:
    """(election, path) of the snapshot with the latest feed time; of equal times the later sync counts."""
    return (accepted.where(F.col("updated").isNotNull()).groupBy("election")
            .agg(F.max_by("path", F.struct("updated", "sync")).alias("path")))


def reconcile(results: DataFrame, accepted: DataFrame) -> DataFrame:
    """One row per stored result that disagrees with its election's newest document.

    problem is 'unlisted' when the document lacks the key and 'stale' when it gives other votes; a
    missing count differs from any number. That happens when an older snapshot lands after a
    newer one, or when a booth is taken out of the feed. Elections without a readable feed time
    aren't compared.
    """
    newest = broadcast_if_small(newest_documents(accepted))
    documents = accepted.join(newest.select("path"), "path", "left_semi")
    feed = (FL.all_votes(documents).groupBy(*RESULT_KEY)
            .agg(F.max_by(F.struct("votes"), "position").alias("feed")))
    compared = (results.join(newest.select("election", F.col("path").alias("feed_path")), "election")
                .join(feed, RESULT_KEY, "left"))
    problem = (F.when(F.col("feed").isNull(), "unlisted")
               .when(~F.col("feed.votes").eqNullSafe(F.col("votes")), "stale"))
    return (compared.withColumn("problem", problem).where(F.col("problem").isNotNull())
            .select(*RESULT_KEY, "problem", "votes", "sync", F.col("feed.votes").alias("feed_votes"), "feed_path"))
