"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyroom.llm.common import stored


def components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in `links` (a, b); component is the smallest id reachable.

    Each round gives a node the smallest label around it and then that label's own label, so
    the number of rounds grows with the logarithm of the longest path.
    """
    edges = stored(links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct())
    labels = stored(edges.groupBy(F.col("a").alias("id")).agg(F.least(F.first("a"), F.min("b")).alias("component")))
    while True:
        near = (edges.join(labels, edges["b"] == labels["id"]).groupBy(F.col("a").alias("near_id"))
                .agg(F.min("component").alias("near")))
        closer = labels.join(near, F.col("id") == F.col("near_id")).select(
            "id", F.col("component").alias("old"), F.least("component", "near").alias("next"))
        jump = labels.select(F.col("id").alias("next"), F.col("component").alias("jump"))
        moved = stored(closer.join(jump, "next").select("id", "old", F.least("next", "jump").alias("component")))
        labels = moved.select("id", "component")
        if moved.where("old <> component").isEmpty():
            return labels
