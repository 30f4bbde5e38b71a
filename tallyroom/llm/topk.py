"""Exact search for the vectors with the largest inner products, by tiles.

Queries and vectors are dealt into tiles of bounded size. Each pair of tiles is one matrix
product, from which every query keeps its best few; the lists of a query are then merged in
a tree, `FAN_IN` at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

QUERY_TILE = 2_048
VECTOR_TILE = 4_096
FAN_IN = 16


def _matrix(table: pa.Table) -> np.ndarray:
    return table["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(table.num_rows, -1)


def _products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact integer inner products: by floating point where no sum can reach 2**53.

    Where sums could exceed 64 bits they are Python's integers, which is slow; so the few large
    vectors that cause it are multiplied apart from the others.
    """
    if not len(queries) or not len(vectors):
        return np.zeros((len(queries), len(vectors)), np.int64)
    height, width = (np.abs(side.astype(np.float64)).max(axis=1) for side in (queries, vectors))
    largest = height.max() * width.max() * queries.shape[1] * 1.001
    if largest < 2**53:
        return (queries.astype(np.float64) @ vectors.astype(np.float64).T).astype(np.int64)
    if largest < 2**63:
        return queries @ vectors.T
    fits = 2**30 / queries.shape[1]**0.5
    if (height > fits).all() or (width > fits).all():
        return queries.astype(object) @ vectors.T.astype(object)
    out = np.empty((len(queries), len(vectors)), object)
    for rows in (height > fits, height <= fits):
        for columns in (width > fits, width <= fits):
            out[np.ix_(rows, columns)] = _products(queries[rows], vectors[columns])
    return out


def _table(matches: list[tuple]) -> pa.Table:
    columns = list(zip(*matches)) or [[]] * 4
    return pa.table({name: pa.array(x, pa.int64()) for name, x in zip(("query_id", "vec_id", "score", "tile"), columns)})


def _best_of_tiles(k: int):
    def best(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        if not queries.num_rows or not vectors.num_rows:
            return _table([])
        ids, asked = vectors["id"].to_numpy(), queries["id"].to_numpy()
        order = np.argsort(ids)  # so that of equal scores the smaller id comes first
        ids = ids[order]
        tile = vectors["tile"][0].as_py()
        out: list[tuple] = []
        for query, row in zip(asked, _products(_matrix(queries), _matrix(vectors)[order])):
            row, own = (row, ids) if not (same := ids == query).any() else (row[~same], ids[~same])
            if len(row) > k:
                last = np.partition(row, len(row) - k)[len(row) - k]
                above = np.flatnonzero(row > last)
                keep = np.concatenate([above, np.flatnonzero(row == last)[:k - len(above)]])
            else:
                keep = np.arange(len(row))
            out += zip([query] * len(keep), own[keep], row[keep], [tile] * len(keep))
        return _table(out)

    return best


def _tiled(rows: DataFrame, size: int) -> tuple[DataFrame, int]:
    """Deal the rows into tiles of about `size` rows by a hash of their id."""
    tiles = -(-rows.count() // size) or 1
    return rows.withColumn("tile", F.pmod(F.xxhash64("id"), F.lit(tiles)).cast("int")), tiles


def top_matches(vectors: DataFrame, queries: Column, *, vec_id: str = "vec_id", vector: str = "embedding",
                k: int = 5, scale: int = 256) -> DataFrame:
    """(query_id, rank, vec_id, score): for each row where `queries` holds, its `k` best others.

    Components x count as floor(`scale` * x); the score is the integer inner product, of equal
    scores the smaller id ranks first. Scores to be returned must fit 64 bits. Rows without an id, and vectors that are null, empty or
    hold null or non-finite components, take no part. Vectors are compared with those of their length.
    """
    x = F.col(vector)
    sound = F.coalesce(F.col(vec_id).isNotNull() & (F.size(x) > 0) & F.forall(x, lambda v: F.coalesce(
        F.abs(v.cast("double")) < float("inf"), F.lit(False))), F.lit(False))
    rows = vectors.where(sound).select(
        F.col(vec_id).cast("long").alias("id"), queries.alias("asks"), F.size(x).alias("length"),
        F.transform(x, lambda v: F.floor(v.cast("double") * scale)).alias("vector"))
    asked, query_tiles = _tiled(rows.where("asks").drop("asks"), QUERY_TILE)
    found, vector_tiles = _tiled(rows.drop("asks"), VECTOR_TILE)
    asked = asked.withColumn("query_tile", F.col("tile")).withColumn("tile", F.explode(F.sequence(F.lit(0), F.lit(vector_tiles - 1))))
    found = found.withColumn("query_tile", F.explode(F.sequence(F.lit(0), F.lit(query_tiles - 1))))
    asked = asked.select(*[F.col(c).alias(c) for c in asked.columns])  # cogroup needs columns of its own on each side
    keys = ["length", "query_tile", "tile"]
    best = asked.groupBy(*keys).cogroup(found.groupBy(*keys)).applyInArrow(
        _best_of_tiles(k), "query_id bigint, vec_id bigint, score bigint, tile bigint")

    lists = best.select("query_id", "tile", F.struct((-F.col("score")).alias("down"), "vec_id").alias("match"))
    while True:
        vector_tiles = -(-vector_tiles // FAN_IN)
        lists = (lists.groupBy("query_id", F.floor(F.col("tile") / FAN_IN).alias("tile"))
                 .agg(F.slice(F.array_sort(F.collect_list("match")), 1, k).alias("matches")))
        if vector_tiles == 1:
            break
        lists = lists.select("query_id", "tile", F.explode("matches").alias("match"))
    return lists.select("query_id", F.posexplode("matches").alias("at", "match")).select(
        "query_id", (F.col("at") + 1).alias("rank"), "match.vec_id", (-F.col("match.down")).alias("score"))
