"""Near duplicates by fingerprint against all pairs in plain Python. The texts are made up."""

import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tallyroom.llm import simhash as S


def plain_fingerprint(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    runs = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(run.encode(), 42) for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_components(prints):
    """id -> smallest id reachable, for (id, fingerprint) pairs."""
    label = {i: i for i, _ in prints}

    def find(i):
        while label[i] != i:
            i = label[i]
        return i

    for i, p in prints:
        for j, q in prints:
            if i < j and bin(p ^ q).count("1") <= 3:
                low, high = sorted((find(i), find(j)))
                label[high] = low
    return {i: find(i) for i, _ in prints}


def test_documents_match_all_pairs(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)] + ["É", "Über", "x y"]
    texts = [None, "", " \n\t", "One", "one", "two words", "Two\x0bWORDS", "long " * 120_000]
    for _ in range(40):
        base = [rng.choice(words) for _ in range(rng.choice([3, 40, 300]))]
        texts.append(" ".join(base))
        for _ in range(3):
            copy = list(base)
            copy[rng.randrange(len(copy))] = "changed"
            texts += [" ".join(copy), " ".join(copy).upper()]
    rows = [(i * 7 % 1009, t, "kept apart") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, fingerprint string")
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in S.near_duplicates(docs).collect()}
    prints = [(i, plain_fingerprint(t)) for i, t, _ in rows]
    groups = plain_components(prints)
    assert got == {i: (f"{p:016x}", groups[i]) for i, p in prints}
    assert len(set(groups.values())) < len(groups) - 40


@pytest.mark.parametrize("levels,tile", [(0, 100_000), (1, 150), (3, 20)])
def test_search_finds_every_near_pair(spark, monkeypatch, levels, tile):
    monkeypatch.setattr(S, "TILE", tile)
    rng = np.random.default_rng(3)
    prints = {int(p) for p in rng.integers(0, 2**64, 300, np.uint64)}
    for p in list(prints):  # families around each, some crowded
        for _ in range(40 if p % 50 == 0 else 3):
            p ^= sum(1 << int(b) for b in set(rng.integers(0, 64, rng.integers(1, 5))))
            prints.add(p)
    rows = [(int(np.array(p, np.uint64).view(np.int64)),) * 2 for p in sorted(prints)]
    links = S.near_fingerprints(spark.createDataFrame(rows, "id bigint, fingerprint bigint"), 3, levels).collect()
    unsigned = [(a % 2**64, b % 2**64) for a, b in links]
    label = {p: p for p in prints}

    def find(p):
        while label[p] != p:
            p = label[p]
        return p

    for a, b in unsigned:
        low, high = sorted((find(a), find(b)))
        label[high] = low
    assert {p: find(p) for p in prints} == plain_components([(p, p) for p in sorted(prints)])


def test_rows_without_or_with_repeated_ids(spark):
    docs = spark.createDataFrame([(None, "same text here now"), (4, "same text here now"), (4, "another text altogether, not alike"),
                                  (9, "same text here now")], "doc_id bigint, text string")
    rows = sorted(map(tuple, S.near_duplicates(docs).drop("fingerprint").collect()), key=str)
    assert rows == [(4, 4), (4, 4), (9, 4), (None, None)]
    assert S.near_duplicates(docs.where(F.lit(False))).collect() == []
