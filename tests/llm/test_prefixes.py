"""The prefix trie against one built in plain Python. The conversations are made up."""

import random

import pytest

from tallyroom.llm import prefixes as P


def plain_trie(turns, ids):
    convs = {i: [] for i in ids}
    for conv, turn, role, text in turns:
        convs.setdefault(conv, []).append(((turn is not None, turn or 0), role or "", text or ""))
    members = {}
    paths = {i: tuple((r, t) for _, r, t in sorted(c)) for i, c in convs.items()}
    for i, path in paths.items():
        for d in range(len(path) + 1):
            members.setdefault(path[:d], set()).add(i)
    out = {}
    for node in sorted(members, key=len, reverse=True):
        children = [m for m in out if len(m) == len(node) + 1 and m[:len(node)] == node]
        leaves = sum(out[c][5] for c in children) or 1
        own = (len(members[node]) - 1) * (len(node[-1][1]) if node else 0)
        out[node] = (min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]), len(children),
                     leaves, own + sum(out[c][6] for c in children), ",".join(map(str, sorted(i for i, p in paths.items() if p == node))))
    return sorted(out.values(), key=str)


def spark_trie(spark, turns, ids=None, **options):
    table = spark.createDataFrame([(*t, "extra") for t in turns], "conv_id bigint, turn bigint, role string, text string, node string")
    named = spark.createDataFrame([(i,) for i in ids], "conv_id bigint") if ids is not None else None
    nodes, ends = P.prefix_trie(table, named, **options)
    rows = nodes.join(P.joined_ids(ends, span=3), "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ids").collect()
    return sorted((tuple(r[:-1]) + (r.ids or "",) for r in rows), key=str)


@pytest.mark.parametrize("height", [8, 2])
def test_matches_a_plain_trie(spark, height):
    rng = random.Random(4)
    said = [(r, t) for r in ("user", "assistant", None) for t in ("yes", "no", "", None, "ünï")]
    turns = []
    for conv in range(40):
        shared = rng.choice([0, 3, 9, 20])
        talk = [said[i % len(said)] for i in range(shared)] + [rng.choice(said) for _ in range(rng.randrange(4))]
        turns += [(conv, i if i else None, *t) for i, t in enumerate(talk)]
    turns += turns[:3]  # repeated rows
    assert spark_trie(spark, turns, range(45), height=height) == plain_trie(turns, range(45))


def test_a_long_conversation_takes_few_rounds(spark):
    turns = [(1, i, "user", "x" * (i % 3)) for i in range(700)] + [(2, i, "user", "x" * (i % 3)) for i in range(650)]
    assert spark_trie(spark, turns) == plain_trie(turns, [])
    assert max(len(P.climbs(d)) for d in range(1, 700)) == 4


def test_without_turns(spark):
    assert spark_trie(spark, []) == []
    assert spark_trie(spark, [], [3, 4]) == [(3, 0, None, 2, 0, 1, 0, "3,4")]
    assert spark_trie(spark, [(None, 1, "user", "x")], [3]) == [(3, 0, None, 1, 0, 1, 0, "3")]
