"""Named queries over one folder of input tables, each a function (spark, folder).

Each function reads the landed archives, elections, ledger and stored results
(or the listings) from `folder` and returns a DataFrame; nothing is collected.
Queries that write tables (the loads, views, streams and database publishing)
live in tallyroom.plans.loads and tallyroom.streaming.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyroom.operators import constraints as C
from tallyroom.operators import flatten as FL
from tallyroom.operators import labels as L
from tallyroom.operators import ledger as LG
from tallyroom.operators import listing as LS
from tallyroom.operators.history import summary_history
from tallyroom.operators.reconciliation import reconcile
from tallyroom.operators.sizing import broadcast_if_small
from tallyroom.operators.swings import booth_swings, changes_of_lead
from tallyroom.plans.feed import FeedRun
from tallyroom.sources import archives as A
from tallyroom.sources.documents import parse_documents, with_area_word
from tallyroom.sources.listing import parse_listing
from tallyroom.sources.tables import (FeedInputs, read_feed_inputs, read_listing_inputs, read_recheck_archives,
                                      read_saved_documents)
from tallyroom.staging import staged


def feed_run(spark: SparkSession, folder: str, shared: bool = False) -> FeedRun:
    return FeedRun(spark, read_feed_inputs(spark, folder), shared=shared)


def accepted_documents(spark: SparkSession, folder: str) -> DataFrame:
    return feed_run(spark, folder).documents.where(F.col("accepted"))


# -- validation and documents ---------------------------------------------------

def archive_members(spark: SparkSession, folder: str) -> DataFrame:
    """Every entry of every readable ZIP archive, with its uncompressed bytes."""
    return A.expand_archives(read_feed_inputs(spark, folder).feed_archives)


def feed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded feed document of every accepted snapshot with its sync number."""
    inputs = read_feed_inputs(spark, folder)
    numbered = LG.number_archives(inputs.feed_archives, inputs.sync_ledger).select("path", "sync")
    documents = parse_documents(with_area_word(inputs.feed_archives, inputs.elections), xml=True)
    return (documents.where(F.col("accepted")).select("path", "election", "xml").join(broadcast_if_small(numbered), "path")
            .select("path", "election", "sync", "xml"))


def feed_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """Feed generation time of every accepted snapshot, as written and as wall clock."""
    return accepted_documents(spark, folder).select("path", "election", "updated_text", "updated")


# -- flattening -----------------------------------------------------------------

def booths(spark: SparkSession, folder: str) -> DataFrame:
    """Booth (polling place) elements of accepted snapshots, one row each."""
    return FL.booths(accepted_documents(spark, folder))


def candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Candidate elements of every area of accepted snapshots, one row each."""
    return FL.candidates(accepted_documents(spark, folder))


def districts(spark: SparkSession, folder: str) -> DataFrame:
    """District elements of accepted snapshots of district elections."""
    return FL.areas_named(accepted_documents(spark, folder), "district")


def wards(spark: SparkSession, folder: str) -> DataFrame:
    """Ward elements of accepted snapshots of ward elections."""
    return FL.areas_named(accepted_documents(spark, folder), "ward")


def parties(spark: SparkSession, folder: str) -> DataFrame:
    """Party list elements of accepted snapshots, one row each."""
    return FL.parties(accepted_documents(spark, folder))


def primary_votes(spark: SparkSession, folder: str) -> DataFrame:
    """First-preference count of every booth candidate of accepted snapshots."""
    return FL.primary_votes(accepted_documents(spark, folder))


def tcp_votes(spark: SparkSession, folder: str) -> DataFrame:
    """Two-candidate-preferred count of every booth candidate, null where absent."""
    return FL.tcp_votes(accepted_documents(spark, folder))


def all_votes(spark: SparkSession, folder: str) -> DataFrame:
    """Primary and TCP counts of every booth candidate, as a results load writes them."""
    return FL.all_votes(accepted_documents(spark, folder))


# -- ledger ---------------------------------------------------------------------

def next_sync(spark: SparkSession, folder: str) -> DataFrame:
    """Next sync number per election: ledger rows plus one."""
    inputs = read_feed_inputs(spark, folder)
    return LG.next_sync(inputs.sync_ledger, inputs.elections, inputs.feed_archives)


# -- results --------------------------------------------------------------------

def results_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Stored results merged with the votes of every accepted snapshot."""
    return feed_run(spark, folder).results


def of_election(inputs: FeedInputs, election: str) -> FeedInputs:
    """The inputs of one election, so that only its archives are read and parsed."""
    one = F.col("election") == election
    return replace(inputs, feed_archives=inputs.feed_archives.where(one), sync_ledger=inputs.sync_ledger.where(one),
                   stored_results=inputs.stored_results.where(one))


def busiest_midpoint(spark: SparkSession, inputs: FeedInputs) -> tuple[str | None, int | None]:
    """The election with most archives that has an accepted one, and its middle accepted sync.

    Of equally busy elections the first by name counts, of two middle syncs the lower.
    """
    busiest = inputs.feed_archives.groupBy("election").count().orderBy(F.desc("count"), "election")
    for election, _ in busiest.collect():  # one entry per election
        accepted = FeedRun(spark, of_election(inputs, election)).accepted
        middle = accepted.agg(F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY sync)")).first()[0]
        if middle is not None:
            return election, int(middle)
    return None, None


def results_as_of_sync(spark: SparkSession, folder: str, election: str | None = None,
                       sync: int | None = None) -> DataFrame:
    """Merged results of one election right after one of this run's syncs.

    Without parameters: the busiest election at its middle sync (see busiest_midpoint).
    """
    if (election is None) != (sync is None):
        raise ValueError("give both election and sync, or neither")
    inputs = read_feed_inputs(spark, folder)
    if election is None:
        election, sync = busiest_midpoint(spark, inputs)
    return FeedRun(spark, of_election(inputs, election or "")).results_as_of(election or "", sync or 0)


def count_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Every write that changes a stored count, including decreases and withdrawals."""
    return feed_run(spark, folder, shared=True).revisions


# -- dimensions -----------------------------------------------------------------

def constraint_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Key, uniqueness and length violations in each accepted snapshot's dimension rows."""
    return C.constraint_violations(accepted_documents(spark, folder))


# -- labelled results and summaries --------------------------------------------

def results_detail(spark: SparkSession, folder: str) -> DataFrame:
    """Every merged result labelled with area, booth, candidate and vote type."""
    return feed_run(spark, folder, shared=True).detail


def results_with_areas(spark: SparkSession, folder: str) -> DataFrame:
    run = feed_run(spark, folder, shared=True)
    return L.with_areas(run.results, run.dim_areas)


def results_with_booths(spark: SparkSession, folder: str) -> DataFrame:
    run = feed_run(spark, folder, shared=True)
    return L.with_booths(run.results, run.dim_booths)


def results_with_candidates(spark: SparkSession, folder: str) -> DataFrame:
    run = feed_run(spark, folder, shared=True)
    return L.with_candidates(run.results, run.dim_candidates)


def results_with_vote_types(spark: SparkSession, folder: str) -> DataFrame:
    run = feed_run(spark, folder)  # read once, so there is nothing to share
    return L.with_vote_types(run.results, run.vote_types)


def hidden_results(spark: SparkSession, folder: str) -> DataFrame:
    """Merged results the views hide, naming the first missing dimension."""
    return feed_run(spark, folder, shared=True).hidden


# -- listings -------------------------------------------------------------------

def listing_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Stamp and file name of every directory-listing line."""
    return parse_listing(read_listing_inputs(spark, folder).feed_listing)


def newest_file(spark: SparkSession, folder: str) -> DataFrame:
    """Newest file of each feed folder by numeric stamp."""
    return LS.newest_file(parse_listing(read_listing_inputs(spark, folder).feed_listing))


def newest_unseen(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed, the newest listed file when it is not already held."""
    inputs = read_listing_inputs(spark, folder)
    return LS.newest_unseen(parse_listing(inputs.feed_listing), inputs.held_files)


def booth_summary_history(spark: SparkSession, folder: str) -> DataFrame:
    """The booth summary after each accepted snapshot's sync, per election."""
    run = feed_run(spark, folder, shared=True)
    return summary_history(run.count_changes(), run.snapshot_indexes)


def with_recheck(spark: SparkSession, folder: str) -> FeedRun:
    """One run over the archives of the count and of its recheck together."""
    inputs = read_feed_inputs(spark, folder)
    archives = inputs.feed_archives.unionByName(read_recheck_archives(spark, folder))
    return FeedRun(spark, replace(inputs, feed_archives=archives), shared=True)


def tcp_changes(run: FeedRun) -> DataFrame:
    """Changes of two-candidate-preferred counts, stored once: few rows of many writes, read several times."""
    return staged(run.count_changes(FL.tcp_votes(run.accepted, carry=("sync",))), "changes")


def booth_swing(spark: SparkSession, folder: str) -> DataFrame:
    """Changes of two-candidate-preferred shares at every booth from one snapshot to the next."""
    run = with_recheck(spark, folder)
    return booth_swings(tcp_changes(run), run.snapshot_indexes)


def lead_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Every snapshot after which another candidate leads an area on two-candidate-preferred votes."""
    run = with_recheck(spark, folder)
    leads = changes_of_lead(tcp_changes(run), run.snapshot_indexes)
    return (leads.join(broadcast_if_small(run.accepted.select("election", "sync", "updated")), ["election", "sync"])
            .select("election", "sync", "updated", "area_id", "area", "ballot_position", "leader", "party", "margin",
                    "previous_position", "previous_leader"))


def xml_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every area in landed archives and in documents kept unpacked, with what each holds."""
    landed = feed_run(spark, folder).documents
    saved = parse_documents(read_saved_documents(spark, folder), member=None)
    return FL.area_contents(landed).unionByName(FL.area_contents(saved))


def feed_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Merged results that each election's newest document gives otherwise or no longer lists."""
    run = feed_run(spark, folder, shared=True)
    return reconcile(run.results, run.accepted)


def quarantine_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected archives per election and reason, with their first and last arrival."""
    run = feed_run(spark, folder)
    rejected = (run.documents.where(~F.col("accepted"))
                .select("election", "reason", "modification_time"))
    return (rejected.groupBy("election", "reason")
            .agg(F.count(F.lit(1)).cast("bigint").alias("archives"),
                 F.min("modification_time").alias("first_arrival"),
                 F.max("modification_time").alias("last_arrival")))
