"""Spark results against the plain-Python reading of the same archives."""

import os

import pyarrow.parquet as pq
import pytest

import brute
from tallyroom.plans import queries as Q
from tallyroom.plans import stored as ST


@pytest.fixture(scope="module", params=os.environ.get("BRUTE_SCALES", "sf0.01,odd").split(","))
def case(request, data_dir):
    folder = f"{data_dir}/{request.param}"
    return folder, brute.load_folder(folder)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _sorted(rows):
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def test_validation(spark, case):
    folder, docs = case
    got = {r.path: (r.accepted, r.reason) for r in ST.snapshot_validation(spark, folder).collect()}
    want = {d["path"]: (d["reason"] is None, d["reason"]) for d in docs}
    assert got == want


@pytest.mark.parametrize("kind", ["areas", "booths", "candidates", "parties", "votes"])
def test_flattened_rows(spark, case, kind):
    folder, docs = case
    want = []
    for d in docs:
        if d["reason"] is None:
            want += brute.flatten(d["path"], d["election"], d["doc"])[kind]
    run = Q.feed_run(spark, folder)
    got = {"areas": run.areas, "booths": run.booths, "candidates": run.candidates,
           "parties": run.parties, "votes": Q.all_votes(spark, folder)}[kind]
    assert _sorted([tuple(r) for r in got.collect()]) == _sorted(want)


def test_timestamps(spark, case):
    folder, docs = case
    got = {r.path: (r.updated_text, r.updated) for r in Q.feed_timestamps(spark, folder).collect()}
    want = {d["path"]: (d["doc"]["updated_text"], brute.wall_clock(d["doc"]["updated_text"]))
            for d in docs if d["reason"] is None}
    assert got == want


def test_merge_and_revisions(spark, case):
    folder, docs = case
    ledger = pq.read_table(f"{folder}/sync_ledger.parquet").to_pylist()
    stored = pq.read_table(f"{folder}/stored_results.parquet").to_pylist()
    syncs = brute.numbered(docs, ledger)
    state, revisions = brute.merge(docs, stored, syncs)
    got = {(r.election, r.area_id, r.booth_id, r.candidate_id, r.vote_type): (r.votes, r.sync)
           for r in Q.results_upsert(spark, folder).collect()}
    assert got == {k: (v[0], v[1]) for k, v in state.items()}
    got_rev = _sorted([tuple(r) for r in Q.count_revisions(spark, folder).collect()])
    assert got_rev == _sorted(revisions)


def test_sync_numbers(spark, case):
    folder, docs = case
    ledger = pq.read_table(f"{folder}/sync_ledger.parquet").to_pylist()
    syncs = brute.numbered(docs, ledger)
    got = {r.path: r.sync for r in ST.sync_ledger(spark, folder).collect()}
    assert got == syncs


def test_quarantine_report(spark, case):
    folder, docs = case
    want = {}
    for d in docs:
        if d["reason"] is not None:
            n, lo, hi = want.get((d["election"], d["reason"]), (0, d["mtime"], d["mtime"]))
            want[(d["election"], d["reason"])] = (n + 1, min(lo, d["mtime"]), max(hi, d["mtime"]))
    got = {(r.election, r.reason): (r.archives, r.first_arrival, r.last_arrival)
           for r in Q.quarantine_report(spark, folder).collect()}
    norm = {k: (v[0], v[1].replace(tzinfo=None), v[2].replace(tzinfo=None)) for k, v in want.items()}
    assert got == norm
