"""Flatten parsed feed documents into rows of areas, booths, candidates, parties and votes.

Every function takes accepted snapshots (rows of parse_documents with accepted = true) and keeps
path and election, so one call handles any number of snapshots. position is the 1-based document
order of the element among the snapshot's elements of that kind; a document without any gives no
rows. No step needs a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyroom.functions import values as V

_ID = ["path", "election"]
VOTE_COLUMNS = ["path", "election", "position", "area_id", "booth_id", "candidate_id",
                "vote_type", "votes"]


def _rows(snapshots: DataFrame, kind: str, *carry: str) -> DataFrame:
    """One row per element of `kind`, with its fields as columns."""
    items = snapshots.select(*_ID, *carry, F.posexplode(kind).alias("_at", "_item"))
    return items.select(*_ID, *carry, (F.col("_at") + 1).cast("int").alias("position"), "_item.*")


def areas(snapshots: DataFrame) -> DataFrame:
    """One row per area element: area_id, area, enrolment, counted, declarations."""
    return _rows(snapshots, "areas").select(
        *_ID, "position", "area_id", "area", "enrolment", V.as_decimal_5_2(F.col("counted")).alias("counted"),
        "declared_party", "declared_name")


def area_contents(documents: DataFrame) -> DataFrame:
    """One row per area element with what it holds: elements of each kind and votes, repeats included."""
    items = documents.select("path", F.posexplode("areas").alias("_at", "_item"))
    return items.select("path", (F.col("_at") + 1).cast("int").alias("position"), *[
        F.col("_item")[name].alias(name) for name in
        ("area_id", "area", "candidates", "booths", "booth_candidates", "fp_votes", "tcp_votes")])


def areas_named(snapshots: DataFrame, area_word: str) -> DataFrame:
    """areas() of the snapshots whose area word is area_word, with the word's column names."""
    return (areas(snapshots.where(F.col("area_word") == area_word))
            .withColumnRenamed("area_id", f"{area_word}_id")
            .withColumnRenamed("area", area_word))


def booths(snapshots: DataFrame) -> DataFrame:
    """One row per booth of every area: area_id, booth_id, name, type."""
    return _rows(snapshots, "booths")


def candidates(snapshots: DataFrame) -> DataFrame:
    """One row per candidate of every area: ballot position, name, party, gender, sitting."""
    return _rows(snapshots, "candidates")


def parties(snapshots: DataFrame) -> DataFrame:
    """One row per party element of the document's parties lists."""
    return _rows(snapshots, "parties")


def _votes(snapshots: DataFrame, *types: Column, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per booth candidate and given vote type; both rows of a booth candidate share position."""
    counts = _rows(snapshots, "counts", *carry)
    typed = counts.select(*_ID, *carry, "position", "area_id", "booth_id", "candidate_id", F.inline(F.array(*types)))
    return typed.select(*VOTE_COLUMNS, *carry)


def _typed(vote_type: int, votes: str) -> Column:
    return F.struct(F.lit(vote_type).alias("vote_type"), F.col(votes).alias("votes"))


def primary_votes(snapshots: DataFrame) -> DataFrame:
    """First-preference count (first primaryVotes child) of every booth candidate."""
    return _votes(snapshots, _typed(1, "primary_votes"))


def tcp_votes(snapshots: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Two-candidate-preferred count (first n2cpVotes child), null when absent; `carry` as for all_votes."""
    return _votes(snapshots, _typed(2, "tcp_votes"), carry=carry)


def all_votes(snapshots: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Both vote types from one flatten; `carry` names snapshot columns to keep, such as sync."""
    return _votes(snapshots, _typed(1, "primary_votes"), _typed(2, "tcp_votes"), carry=carry)
