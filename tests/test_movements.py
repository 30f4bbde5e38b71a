"""Swings, leads, seats, flows and reconciliation against a replay of the count in plain Python."""

from fractions import Fraction

import pyarrow.parquet as pq
import pytest

import brute
from tallyroom.plans import queries as Q


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def count(request, data_dir):
    """The folder, and the replay of feed archives with (True) and without (False) the recheck's."""
    folder = f"{data_dir}/{request.param}"
    ledger, stored = (pq.read_table(f"{folder}/{t}.parquet").to_pylist() for t in ("sync_ledger", "stored_results"))
    replays = {}
    for recheck in (False, True):
        docs = brute.load_tables(folder, "feed_archives", *["recheck_archives"] * recheck)
        syncs = brute.numbered(docs, ledger)
        states = [(e, d, dict(state)) for e, d, state in brute.replay(docs, stored, syncs)]
        replays[recheck] = docs, syncs, states, brute.dimensions(docs, syncs)
    return folder, replays


def tcp_by(state, *parts):
    """Votes by the given parts of the key, of counts that aren't null."""
    out = {}
    for key, votes in state.items():
        if key[4] == 2 and votes is not None:
            group = out.setdefault(tuple(key[i] for i in parts), {})
            group[key[3]] = group.get(key[3], 0) + votes
    return out


def leader_of(sums):
    ranked = sorted((-votes, position) for position, votes in sums.items())
    return ranked[0][1], ranked[1][0] - ranked[0][0] if len(ranked) > 1 else None


def test_booth_swing(spark, count):
    folder, replays = count
    _, syncs, states, _ = replays[True]
    want, before = {}, {}
    for election, doc, state in states:
        shares = {(booth, c): Fraction(v, sum(sums.values())) for booth, sums in tcp_by(state, 0, 1, 2).items()
                  if sum(sums.values()) > 0 for c, v in sums.items()}
        if doc:
            want.update({(election, syncs[doc["path"]], *booth[1:], c): (float(before[booth, c]), float(share))
                         for (booth, c), share in shares.items() if before.get((booth, c), share) != share})
        before = shares
    rows = Q.booth_swing(spark, folder).collect()
    got = {(r.election, r.sync, r.area_id, r.booth_id, r.ballot_position): (r.share_before, r.share) for r in rows}
    assert len(rows) == len(got) and got.keys() == want.keys() and want
    assert all(got[k] == pytest.approx(want[k]) for k in want)
    assert all(r.swing == pytest.approx(r.share - r.share_before) for r in rows)


def test_lead_changes(spark, count):
    folder, replays = count
    _, syncs, states, _ = replays[True]
    want, last = set(), {}
    for election, doc, state in states:
        for area, sums in tcp_by(state, 0, 1).items():
            leader, margin = leader_of(sums)
            if doc and last.get(area) != leader:
                want.add((election, syncs[doc["path"]], area[1], leader, margin, last.get(area)))
            last[area] = leader
    rows = Q.lead_changes(spark, folder).collect()
    assert len(rows) == len(want) > 0
    assert {(r.election, r.sync, r.area_id, r.ballot_position, r.margin, r.previous_position) for r in rows} == want


def final_states(replay):
    return {election: state for election, _, state in replay[2]}


def test_feed_reconciliation(spark, count):
    folder, replays = count
    docs, syncs, _, _ = replays[False]
    newest = {}
    for d in docs:
        time = d["reason"] is None and brute.wall_clock(d["doc"]["updated_text"])
        if time and (d["election"] not in newest or (time, syncs[d["path"]]) > newest[d["election"]][0]):
            newest[d["election"]] = (time, syncs[d["path"]]), d
    state, _ = brute.merge(docs, pq.read_table(f"{folder}/stored_results.parquet").to_pylist(), syncs)
    want = set()
    for election, (_, d) in newest.items():
        feed = {(election, *row[3:7]): row[7] for row in brute.flatten(d["path"], election, d["doc"])["votes"]}
        for key, (votes, sync, _) in state.items():
            if key[0] == election and (key not in feed or feed[key] != votes):
                want.add((*key, "stale" if key in feed else "unlisted", votes, sync, feed.get(key), d["path"]))
    rows = [tuple(r) for r in Q.feed_reconciliation(spark, folder).collect()]
    assert len(rows) == len(want) and set(rows) == want


def test_xml_scan(spark, count):
    folder, replays = count
    want = set()

    def scan(path, doc):
        rows = brute.flatten(path, "", doc)
        for i, area in enumerate(doc["areas"], 1):
            booths = brute.grandchildren(area, "booths", "booth")
            counts = [c for b in booths for c in brute.grandchildren(b, "boothCandidates", "boothCandidate")]
            tcp = [brute.children(c, "n2cpVotes") for c in counts]
            want.add((path, i, *rows["areas"][i - 1][3:5], len(brute.grandchildren(area, "candidates", "candidate")), len(booths),
                      len(counts), sum(brute.as_int(brute.children(c, "primaryVotes")[0].text) for c in counts),
                      sum(brute.as_int(t[0].text) for t in tcp if t)))

    for d in replays[False][0]:
        if d["reason"] is None:
            scan(d["path"], d["doc"])
    for r in pq.read_table(f"{folder}/saved_documents.parquet").to_pylist():
        reason, doc = brute.parse_xml(r["content"], r["area_word"])
        if reason is None:
            scan(r["path"], doc)
    rows = [tuple(r) for r in Q.xml_scan(spark, folder).collect()]
    assert len(rows) == len(want) and set(rows) == want


def test_labels(spark, count):
    """Each join with a dimension, and all of them together, against lookups in plain Python."""
    folder, replays = count
    docs, syncs, _, (areas, booths, candidates) = replays[False]
    state, _ = brute.merge(docs, pq.read_table(f"{folder}/stored_results.parquet").to_pylist(), syncs)
    results = [(*key, votes) for key, (votes, _, _) in state.items()]
    types = {1: "primary", 2: "tcp"}
    by_area = {(*r, *areas[r[:2]][4:6]) for r in results if r[:2] in areas}
    by_booth = {(*r, *booths[r[:3]][5:7]) for r in results if r[:3] in booths}
    by_candidate = {(*r, *candidates[(*r[:2], r[3])][5:7]) for r in results if (*r[:2], r[3]) in candidates}
    for query, want in ((Q.results_with_areas, by_area), (Q.results_with_booths, by_booth),
                        (Q.results_with_candidates, by_candidate), (Q.results_with_vote_types, {(*r, types[r[4]]) for r in results})):
        rows = [tuple(r) for r in query(spark, folder).collect()]
        assert len(rows) == len(want) > 0 and set(rows) == want, query.__name__
    detail = {(*r[:2], areas[r[:2]][4], r[2], booths[r[:3]][5], r[3], *candidates[(*r[:2], r[3])][5:7], r[4], types[r[4]], r[5])
              for r in results if r[:2] in areas and r[:3] in booths and (*r[:2], r[3]) in candidates}
    rows = [tuple(r) for r in Q.results_detail(spark, folder).collect()]
    assert len(rows) == len(detail) and set(rows) == detail
    assert Q.hidden_results(spark, folder).count() == len(results) - len(detail)
