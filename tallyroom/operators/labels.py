"""Labelling merged results with their dimensions (the results view).

All joins are inner equi-joins on keys that are unique in the dimension
tables (the constraint rule guarantees it), so no result row repeats; a
result without a match is hidden from the views and reported by
hidden_results. Join strategy is left to Catalyst and adaptive execution:
small dimension tables are broadcast at runtime, large ones sort-merge
joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VALUE_COLUMNS = ["election", "area_id", "booth_id", "candidate_id", "vote_type", "votes"]


def _areas(areas: DataFrame) -> DataFrame:
    return areas.select("election", "area_id", "area", "enrolment")


def _booths(booths: DataFrame) -> DataFrame:
    return booths.select("election", "area_id", "booth_id", F.col("name").alias("booth_name"),
                         F.col("type").alias("booth_type"))


def _candidates(candidates: DataFrame) -> DataFrame:
    return candidates.select("election", "area_id", F.col("ballot_position").alias("candidate_id"),
                             "ballot_name", "party")


def with_areas(results: DataFrame, areas: DataFrame) -> DataFrame:
    return (results.select(*VALUE_COLUMNS).join(_areas(areas), ["election", "area_id"])
            .select(*VALUE_COLUMNS, "area", "enrolment"))


def with_booths(results: DataFrame, booths: DataFrame) -> DataFrame:
    return (results.select(*VALUE_COLUMNS)
            .join(_booths(booths), ["election", "area_id", "booth_id"])
            .select(*VALUE_COLUMNS, "booth_name", "booth_type"))


def with_candidates(results: DataFrame, candidates: DataFrame) -> DataFrame:
    return (results.select(*VALUE_COLUMNS)
            .join(_candidates(candidates), ["election", "area_id", "candidate_id"])
            .select(*VALUE_COLUMNS, "ballot_name", "party"))


def with_vote_types(results: DataFrame, vote_types: DataFrame) -> DataFrame:
    return (results.select(*VALUE_COLUMNS)
            .join(F.broadcast(vote_types.select("vote_type", "type")), "vote_type")
            .select(*VALUE_COLUMNS, "type"))


DETAIL_COLUMNS = ["election", "area_id", "area", "booth_id", "booth_name", "ballot_position",
                  "ballot_name", "party", "vote_type", "type", "votes"]


def labelled(results: DataFrame, areas: DataFrame, booths: DataFrame, candidates: DataFrame,
             vote_types: DataFrame) -> DataFrame:
    """`results`, whatever its other columns, with all labels; rows without a match are dropped."""
    return (results
            .join(_booths(booths).drop("booth_type"), ["election", "area_id", "booth_id"])
            .join(_areas(areas).drop("enrolment"), ["election", "area_id"])
            .join(_candidates(candidates), ["election", "area_id", "candidate_id"])
            .join(F.broadcast(vote_types.select("vote_type", "type")), "vote_type"))


def results_detail(results: DataFrame, areas: DataFrame, booths: DataFrame,
                   candidates: DataFrame, vote_types: DataFrame) -> DataFrame:
    """Every result that matches an area, booth, candidate and vote type, with their labels."""
    return (labelled(results.select(*VALUE_COLUMNS), areas, booths, candidates, vote_types)
            .withColumnRenamed("candidate_id", "ballot_position")
            .select(*DETAIL_COLUMNS))


def hidden_results(results: DataFrame, areas: DataFrame, booths: DataFrame,
                   candidates: DataFrame, vote_types: DataFrame) -> DataFrame:
    """Results the views drop, naming the first missing match: area, booth, candidate, vote_type."""
    def marker(df, keys, name):
        return df.select(*keys).distinct().withColumn(name, F.lit(True))

    flagged = (results
               .join(marker(areas, ["election", "area_id"], "_area"), ["election", "area_id"], "left")
               .join(marker(booths, ["election", "area_id", "booth_id"], "_booth"),
                     ["election", "area_id", "booth_id"], "left")
               .join(marker(_candidates(candidates), ["election", "area_id", "candidate_id"],
                            "_cand"), ["election", "area_id", "candidate_id"], "left")
               .join(F.broadcast(marker(vote_types, ["vote_type"], "_vt")), "vote_type", "left"))
    missing = (F.when(F.col("_area").isNull(), F.lit("area"))
               .when(F.col("_booth").isNull(), F.lit("booth"))
               .when(F.col("_cand").isNull(), F.lit("candidate"))
               .when(F.col("_vt").isNull(), F.lit("vote_type")))
    return (flagged.withColumn("missing", missing).where(F.col("missing").isNotNull())
            .select(*VALUE_COLUMNS, "sync", "missing"))
