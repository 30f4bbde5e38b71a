"""One load over a set of landed archives, as lazy DataFrames.

FeedRun wires the steps together: unzip and parse every archive once,
validate it, number it in arrival order, flatten the accepted snapshots,
check the dimension constraints, pick each election's dimension snapshot,
and merge the votes into the stored results. Every property is a DataFrame;
nothing is collected.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyroom.operators import constraints as C
from tallyroom.operators import dimensions as D
from tallyroom.operators import flatten as FL
from tallyroom.operators import history as H
from tallyroom.operators import labels as L
from tallyroom.operators import ledger as LG
from tallyroom.operators import merge as M
from tallyroom.operators.sizing import broadcast_if_small
from tallyroom.schemas import RESULT_KEY
from tallyroom.sources.documents import parse_documents, with_area_word
from tallyroom.sources.tables import FeedInputs
from tallyroom.staging import DOCUMENTS_PER_GROUP, staged


def utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


class FeedRun:
    """The DataFrames of one load over `inputs`, with run clock `now`.

    With shared=True the parsed snapshots are stored once, because many branches of the plans
    built on them read them. keep_rejected adds the bytes of rejected archives to them. `parsed`
    gives the archives as parse_documents does, stored already, when several runs share them; it
    may hold more archives than `inputs`.
    """

    def __init__(self, spark: SparkSession, inputs: FeedInputs, now: dt.datetime | None = None,
                 shared: bool = False, keep_rejected: bool = False, parsed: DataFrame | None = None):
        self.spark = spark
        self.inputs = inputs
        self.now = now or utc_now()
        self.shared = shared
        self.keep_rejected = keep_rejected
        self.parsed = parsed

    # -- documents -------------------------------------------------------
    @cached_property
    def documents(self) -> DataFrame:
        """Every archive with its verdict and parse (see parse_documents)."""
        return parse_documents(with_area_word(self.inputs.feed_archives, self.inputs.elections),
                               rejected_content=self.keep_rejected)

    @cached_property
    def numbered(self) -> DataFrame:
        """(election, path, modification_time, sync) of every archive."""
        return LG.number_archives(self.inputs.feed_archives, self.inputs.sync_ledger)

    @cached_property
    def snapshots(self) -> DataFrame:
        """documents with their sync numbers; stored once when the run is shared."""
        syncs = broadcast_if_small(self.numbered.select("path", "sync"))
        if self.parsed is not None:
            return self.parsed.join(syncs, "path")
        snapshots = self.documents.join(syncs, "path")
        return staged(snapshots, "snapshots", DOCUMENTS_PER_GROUP) if self.shared else snapshots

    @cached_property
    def accepted(self) -> DataFrame:
        return self.snapshots.where(F.col("accepted"))

    @cached_property
    def verdicts(self) -> DataFrame:
        """(path, election, accepted, reason) of every archive."""
        return self.documents.select("path", "election", "accepted", "reason")

    @cached_property
    def ledger_rows(self) -> DataFrame:
        return LG.ledger_rows(self.snapshots, self.now)

    # -- flattened rows --------------------------------------------------
    @cached_property
    def areas(self) -> DataFrame:
        return FL.areas(self.accepted)

    @cached_property
    def booths(self) -> DataFrame:
        return FL.booths(self.accepted)

    @cached_property
    def candidates(self) -> DataFrame:
        return FL.candidates(self.accepted)

    @cached_property
    def parties(self) -> DataFrame:
        return FL.parties(self.accepted)

    @cached_property
    def writes(self) -> DataFrame:
        """all_votes rows of accepted snapshots with their sync."""
        return FL.all_votes(self.accepted, carry=("sync",))

    # -- constraints and dimensions ----------------------------------------
    @cached_property
    def violations(self) -> DataFrame:
        return C.constraint_violations(self.accepted)

    @cached_property
    def chosen(self) -> DataFrame:
        """(election, table_name, path): the newest snapshot that breaks no rule of each dimension."""
        return staged(D.chosen_snapshots(self.accepted), "chosen")

    def dimension(self, table: str) -> DataFrame:
        """Each election's rows of `table`. Only the chosen snapshots are flattened."""
        chosen = broadcast_if_small(self.chosen.where(F.col("table_name") == table).select("path"))
        flatten = {"areas": FL.areas, "booths": FL.booths, "candidates": FL.candidates, "parties": FL.parties}
        return flatten[table](self.accepted.join(chosen, "path", "left_semi"))

    @cached_property
    def dim_areas(self) -> DataFrame:
        return self.dimension("areas")

    @cached_property
    def dim_booths(self) -> DataFrame:
        return self.dimension("booths")

    @cached_property
    def dim_candidates(self) -> DataFrame:
        return self.dimension("candidates")

    @cached_property
    def vote_types(self) -> DataFrame:
        return D.vote_types(self.spark)

    # -- results -------------------------------------------------------------
    @cached_property
    def results(self) -> DataFrame:
        """Stored results merged with every accepted snapshot's votes."""
        return M.merge_results(self.inputs.stored_results, self.writes, self.now)

    def results_as_of(self, election: str, sync: int) -> DataFrame:
        """Merged results of one election right after its sync `sync` of this run."""
        one = F.col("election") == election
        writes = FL.all_votes(self.accepted.where(one & (F.col("sync") <= sync)), carry=("sync",))
        return M.merge_results(self.inputs.stored_results.where(one), writes, self.now)

    @cached_property
    def revisions(self) -> DataFrame:
        """Every write that changes a count (see merge.count_revisions), with its snapshot's path."""
        revisions = M.count_revisions(self.inputs.stored_results, self.writes)
        paths = broadcast_if_small(self.accepted.select("election", "sync", "path"))
        return (revisions.join(paths, ["election", "sync"])
                .select(*RESULT_KEY, "path", "position", "sync", "old_votes", "new_votes", "decreased"))

    @cached_property
    def detail(self) -> DataFrame:
        return self.labelled(self.results)

    def labelled(self, results: DataFrame) -> DataFrame:
        """`results` with the labels of this run's dimensions."""
        return L.results_detail(results, self.dim_areas, self.dim_booths, self.dim_candidates, self.vote_types)

    @cached_property
    def snapshot_indexes(self) -> DataFrame:
        """(election, sync, idx): accepted snapshots counted from 1 in sync order, per election."""
        return H.snapshot_indexes(self.accepted)

    def count_changes(self, writes: DataFrame | None = None) -> DataFrame:
        """Every change of a labelled count over the run's snapshots (see history.count_changes)."""
        return H.count_changes(
            self.inputs.stored_results, self.writes if writes is None else writes, self.snapshot_indexes,
            lambda rows: L.labelled(rows, self.dim_areas, self.dim_booths, self.dim_candidates, self.vote_types))

    @cached_property
    def hidden(self) -> DataFrame:
        return L.hidden_results(self.results, self.dim_areas, self.dim_booths,
                                self.dim_candidates, self.vote_types)
