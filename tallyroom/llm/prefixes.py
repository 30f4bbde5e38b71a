"""The trie of conversations that begin alike, with totals over its subtrees.

A node stands for a sequence of first turns. Totals climb the trie in bands of HEIGHT depths: every
node adds its value to its ancestors within its own band only. The topmost nodes of the bands, the
band roots, then form a trie of their own, HEIGHT times less deep, which is summed the same way, and
each band root's complete total is at last added to the ancestors in the band above it. So a value
is copied to at most HEIGHT nodes at a time, and the number of rounds grows with the logarithm of
the longest conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyroom.llm.common import stored

HEIGHT = 8
ID = 16  # bytes of a node's name
ROOT = bytes(ID)

_NODE_ROWS = "node binary, depth int, parent binary, n_chars bigint, conv_id bigint, ends boolean, above array<binary>"


def climbs(depth: int, height: int = HEIGHT) -> list[range]:
    """For each round that the node at `depth` takes part in, the depths it adds its total to.

    In round r only depths divisible by height**r count. A node below its band's root adds to its
    ancestors in the band; a band root, when its own total is complete, to those in the band above.
    """
    out, step = [], 1
    while depth and depth % step == 0:
        band = step * height
        out.append(range(depth - band if depth % band == 0 else depth - depth % band, depth, step))
        step = band
    return out


def _paths(height: int):
    """Batch function: the nodes on each conversation's path from the root, of which the last is where it ends."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("node", pa.binary()), ("depth", pa.int32()), ("parent", pa.binary()), ("n_chars", pa.int64()),
                            ("conv_id", pa.int64()), ("ends", pa.bool_()), ("above", pa.list_(pa.binary()))])
        for batch in batches:
            rows: list[tuple] = []
            for conv_id, turns in zip(batch.column("conv_id").to_pylist(), batch.column("turns")):
                path, sizes = [ROOT], [0]
                for turn in turns:
                    path.append(hashlib.blake2b(path[-1] + turn["digest"].as_py(), digest_size=ID).digest())
                    sizes.append(turn["n_chars"].as_py())
                for depth, node in enumerate(path):
                    above = [b"".join(path[d] for d in depths) for depths in climbs(depth, height)]
                    rows.append((node, depth, path[depth - 1] if depth else None, sizes[depth], conv_id, depth == len(path) - 1, above))
                    if len(rows) == 50_000:
                        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                        rows = []
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    return run


def _sums(values: DataFrame, names: list[str]) -> DataFrame:
    return values.groupBy("node").agg(*[F.sum(name).alias(name) for name in names])


def _copied_up(values: DataFrame, level: int, names: list[str]) -> DataFrame:
    """Every value once for each ancestor that its node adds to in round `level`."""
    joined = F.get("above", F.lit(level))
    starts = F.sequence(F.lit(1), F.octet_length(joined), F.lit(ID))
    return values.select(F.explode(F.transform(starts, lambda i: F.substring(joined, i, F.lit(ID)))).alias("node"), *names)


def subtree_sums(nodes: DataFrame, names: list[str], height: int = HEIGHT) -> DataFrame:
    """(node, *names): each column of `nodes` summed over the subtree of every node, itself included.

    nodes: node, depth, above (see climbs) and the columns to sum.
    """
    deepest = nodes.agg(F.max("depth")).first()[0] or 0

    def summed(values: DataFrame, level: int) -> DataFrame:
        band = height**(level + 1)
        inside = values.where(F.col("depth") % band != 0)
        local = _sums(values.select("node", *names).unionByName(_copied_up(inside, level, names)), names)
        if deepest < band:
            return local
        local = stored(local)
        roots = values.where(F.col("depth") % band == 0).select("node", "depth", "above")
        complete = stored(summed(stored(roots.join(local, "node")), level + 1))
        lower = roots.where("depth > 0").join(complete, "node")
        others = local.join(roots.select("node"), "node", "left_anti")
        # A band root has its complete total already; it only gives to the nodes above it.
        given = _copied_up(lower, level, names).join(roots.select("node"), "node", "left_anti")
        return complete.unionByName(_sums(others.unionByName(given), names))

    return summed(nodes.select("node", "depth", "above", *names), 0)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, *, conv_id: str = "conv_id", order: str = "turn",
                role: str = "role", text: str = "text", height: int = HEIGHT) -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie, and where each conversation ends.

    Turns are put in order by `order`, null first; equal ones by role and text. Null roles and texts
    count as empty, and two turns are the same if role and text are. `conversations` may name
    conversations (`conv_id`) without any turn; they end at the root, as do conversations that
    it names and `turns` doesn't hold. Rows without an id are left out.

    nodes: node (the name of a sequence of turns), depth, conv_id (smallest of the conversations that
    begin with it), parent_conv_id (the parent's), n_convs, n_children, n_leaves (childless nodes in
    the subtree) and saved_tokens (over the subtree, the characters of each node's last turn for
    every conversation but one that shares it). ends: node, conv_id.
    """
    said = [F.coalesce(F.col(c), F.lit("")) for c in (role, text)]
    digest = F.unhex(F.sha2(F.concat(F.char_length(said[0]).cast("string"), F.lit(":"), *said), 256))
    turn = F.struct(F.col(order).alias("at"), said[0].alias("role"), digest.alias("digest"), F.char_length(said[1]).cast("bigint").alias("n_chars"))
    # Of every turn only a digest and its length stay, so even a very long conversation is a small row.
    each = turns.where(F.col(conv_id).isNotNull()).select(F.col(conv_id).cast("bigint").alias("conv_id"), turn.alias("turn"))
    if conversations is not None:
        named = conversations.where(F.col(conv_id).isNotNull()).select(F.col(conv_id).cast("bigint").alias("conv_id"))
        each = each.unionByName(named.withColumn("turn", F.lit(None)), allowMissingColumns=True)
    paths = stored(each.groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
                   .select("conv_id", F.transform("turns", lambda t: F.struct(t["digest"].alias("digest"), t["n_chars"].alias("n_chars"))).alias("turns"))
                   .mapInArrow(_paths(height), _NODE_ROWS))

    facts = [F.min("depth").alias("depth"), F.min("parent").alias("parent"), F.min("n_chars").alias("n_chars"), F.first("above").alias("above")]
    nodes = stored(paths.groupBy("node").agg(F.count(F.lit(1)).alias("n_convs"), F.min("conv_id").alias("conv_id"), *facts))
    children = nodes.where("depth > 0").groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = stored(nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0))))
    valued = nodes.select("node", "depth", "above", (F.col("n_children") == 0).cast("bigint").alias("n_leaves"),
                          ((F.col("n_convs") - 1) * F.col("n_chars")).alias("saved_tokens"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    out = (nodes.join(subtree_sums(valued, ["n_leaves", "saved_tokens"], height), "node").join(parents, "parent", "left")
           .select("node", "depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"))
    return out, paths.where("ends").select("node", "conv_id")


def joined_ids(ends: DataFrame, span: int = 2**16) -> DataFrame:
    """(node, ids): the ids that end at each node, ascending and joined by commas.

    Ids are first joined in ranges of `span` numbers, so that no task sorts all of a node's.
    """
    def joined(parts: Column) -> Column:
        return F.array_join(parts, ",")

    ranges = ends.groupBy("node", F.floor(F.col("conv_id") / span).alias("range")).agg(
        joined(F.transform(F.sort_array(F.collect_list("conv_id")), lambda i: i.cast("string"))).alias("ids"))
    lists = ranges.groupBy("node").agg(F.sort_array(F.collect_list(F.struct("range", "ids"))).alias("parts"))
    return lists.select("node", joined(F.col("parts.ids")).alias("ids"))
