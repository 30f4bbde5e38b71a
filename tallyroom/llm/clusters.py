"""k-means over vectors whose dimensions are dealt into blocks of columns.

Vectors are cut twice: into tiles of rows and into blocks of dimensions. In each round the tasks of
a block compute exact partial distances to their slice of the centroids; the parts of a tile are
added up, which gives every vector its nearest centroid; and each block then moves its own slice to
the means of its columns. No task ever holds whole vectors or all rows.

All numbers are integers, so the result depends neither on the order of sums nor on the tiles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyroom.llm.common import stored

TILE = 2_048
BLOCK = 16  # dimensions
LARGEST = 2**26  # of a component; squared distances of up to 512 such dimensions fit 64 bits

_KEYS = "tile int, block int"


def _packed(rows: pa.Table) -> pa.Table:
    """One tile's columns of one block as one binary value, in order of the rows' numbers."""
    rows = rows.sort_by("row")
    values = rows["x"].combine_chunks().flatten().to_numpy().astype(np.int32)
    return pa.table({"tile": rows["tile"][:1], "block": rows["block"][:1], "x": pa.array([values.tobytes()], pa.binary())})


def _partial_distances(centroids: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for block, width, value in zip(*(batch.column(c).to_pylist() for c in ("block", "width", "x"))):
                x = np.frombuffer(value, np.int32).reshape(-1, width).astype(np.int64)
                part = centroids[:, block * BLOCK:block * BLOCK + width]
                out.append(np.stack([((x - c) ** 2).sum(axis=1) for c in part], axis=1).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column("tile"), pa.array(out, pa.binary())], ["tile", "parts"])

    return run


def _nearest(k: int):
    def run(parts: pa.Table) -> pa.Table:
        distances = sum(np.frombuffer(part.as_py(), np.int64).reshape(-1, k) for part in parts["parts"])
        cluster = distances.argmin(axis=1)  # of equal distances the first, so the smaller number
        best = distances[np.arange(len(cluster)), cluster]
        return pa.table({"tile": parts["tile"][:1], "cluster": pa.array([cluster.astype(np.int32).tobytes()], pa.binary()),
                         "distance": pa.array([best.tobytes()], pa.binary())})

    return run


def _sums(k: int):
    """Per partition and block: the sum of each cluster's columns, and how many rows it has."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, width, value, cluster in zip(*(batch.column(c).to_pylist() for c in ("block", "width", "x", "cluster"))):
                x = np.frombuffer(value, np.int32).reshape(-1, width).astype(np.int64)
                of = np.frombuffer(cluster, np.int32)
                sums = total.setdefault(block, np.zeros((k, width + 1), np.int64))
                np.add.at(sums, of, np.concatenate([x, np.ones((len(x), 1), np.int64)], axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int32()), pa.array([s.tobytes() for s in total.values()], pa.binary())],
                                         ["block", "sums"])

    return run


def _moved_slice(centroids: np.ndarray):
    def run(parts: pa.Table) -> pa.Table:
        k = len(centroids)
        block = parts["block"][0].as_py()
        sums = sum(np.frombuffer(part.as_py(), np.int64).reshape(k, -1) for part in parts["sums"])
        held = sums[:, -1] > 0
        moved = centroids[:, block * BLOCK:block * BLOCK + sums.shape[1] - 1].copy()
        moved[held] = sums[held, :-1] // sums[held, -1:]
        return pa.table({"block": parts["block"][:1], "centroids": pa.array([moved.tobytes()], pa.binary())})

    return run


def _unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for tile, cluster, distance in zip(*(batch.column(c).to_pylist() for c in ("tile", "cluster", "distance"))):
            cluster, distance = np.frombuffer(cluster, np.int32), np.frombuffer(distance, np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(cluster), tile, np.int32)), pa.array(np.arange(len(cluster), dtype=np.int32)),
                                              pa.array(cluster), pa.array(distance)], ["tile", "row", "cluster", "distance"])


def cluster_vectors(vectors: DataFrame, *, vec_id: str = "vec_id", vector: str = "embedding", dimensions: int = 64,
                    k: int = 16, rounds: int = 3, scale: int = 64, seed: int = 1) -> DataFrame:
    """Per vector: its id, cluster, squared distance from the centroid, the cluster's inertia, inertia and centroid.

    Components x count as floor(`scale` * x). The first centroids are the `k` vectors with the
    smallest SHA-256 of "seed:id". Each of `rounds` rounds assigns every vector to the nearest
    centroid (of equally near ones to that with the smaller number) and moves each centroid to the
    floor of its vectors' mean; one without vectors stays. Then vectors are assigned once more.

    Left out are rows without an id, vectors of other lengths, null or holding null or non-finite
    components, and those with a scaled component beyond `LARGEST`, whose distances could exceed
    64 bits. Rows that repeat an id count each. With fewer than `k` vectors each is a centroid.
    """
    x = F.col(vector)
    sound = F.coalesce(F.col(vec_id).isNotNull() & (F.size(x) == dimensions) & F.forall(x, lambda v: F.coalesce(
        F.abs(v.cast("double") * scale) < LARGEST, F.lit(False))), F.lit(False))
    kept = vectors.where(sound).select(F.col(vec_id).alias("id"), F.transform(x, lambda v: F.floor(v.cast("double") * scale)).alias("x"))
    tiles = -(-kept.count() // TILE) or 1
    dealt = kept.withColumn("tile", F.pmod(F.xxhash64("id", "x"), F.lit(tiles)).cast("int"))
    # A tile is about TILE rows, whatever the table's size.
    rows = stored(dealt.groupBy("tile").agg(F.array_sort(F.collect_list(F.struct("id", "x"))).alias("items"))
                  .select("tile", F.posexplode("items").alias("row", "item")).select("tile", "row", "item.id", "item.x"))

    first = rows.select("x", F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256).alias("hash")).orderBy("hash", "x").limit(k)
    centroids = np.array([row.x for row in first.collect()], np.int64).reshape(-1, dimensions)
    cut = [F.struct(F.lit(b).alias("block"), F.slice("x", b * BLOCK + 1, BLOCK).alias("x")) for b in range(-(-dimensions // BLOCK))]
    blocks = stored(rows.select("tile", "row", F.inline(F.array(*cut))).groupBy("tile", "block").applyInArrow(_packed, f"{_KEYS}, x binary"))
    blocks = blocks.withColumn("width", F.least(F.lit(BLOCK), F.lit(dimensions) - F.col("block") * BLOCK))

    def assigned() -> DataFrame:
        parts = blocks.mapInArrow(_partial_distances(centroids), "tile int, parts binary")
        return parts.groupBy("tile").applyInArrow(_nearest(len(centroids)), "tile int, cluster binary, distance binary")

    for _ in range(rounds if len(centroids) else 0):
        sums = blocks.join(assigned(), "tile").mapInArrow(_sums(len(centroids)), "block int, sums binary")
        slices = sums.groupBy("block").applyInArrow(_moved_slice(centroids), "block int, centroids binary").orderBy("block").collect()
        centroids = np.concatenate([np.frombuffer(s.centroids, np.int64).reshape(len(centroids), -1) for s in slices], axis=1)

    found = stored(rows.select("tile", "row", "id").join(
        assigned().mapInArrow(_unpacked, "tile int, row int, cluster int, distance bigint"), ["tile", "row"]))
    spread = dict(found.groupBy("cluster").agg(F.sum("distance")).collect())  # k rows at most
    facts = vectors.sparkSession.createDataFrame(
        [(n, inertia, sum(spread.values()), centroids[n].tolist()) for n, inertia in spread.items()],
        "cluster int, cluster_inertia bigint, inertia bigint, centroid array<bigint>")
    return found.join(F.broadcast(facts), "cluster").select(
        F.col("id").alias(vec_id), "cluster", "distance", "cluster_inertia", "inertia", "centroid")
