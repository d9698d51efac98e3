"""Clustering vectors around centroids, with most comparisons ruled out for whole blocks of vectors at once.

Vectors are put in the order of a Hilbert curve, which keeps neighbours together, and cut into blocks that know the
smallest and largest value of each component. The distances from a centroid to the nearest and farthest corner of such a
box bound its distances to all vectors in it. A centroid that is farther from the nearest corner than another one from its
farthest corner is nobody's nearest, and only the others are compared with each vector.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mallflow.session import work_dir
from mallflow.sources.tables import write_parquet

BLOCK = 512
# Bits of each component that go into the order on the curve.
GRID_BITS = 4
# Squared distances between vectors with smaller components fit into 64 bits.
LARGEST = 1 << 27
BLOCKS = "vec_ids array<long>, vectors array<int>, low array<int>, high array<int>"


def hilbert_keys(grid: np.ndarray, bits: int) -> np.ndarray:
    """Places on a Hilbert curve, as rows of bytes that sort like numbers, of points with coordinates of so many bits."""
    x = grid.T.astype(np.int64)
    axes = len(x)
    for q in (1 << k for k in range(bits - 1, 0, -1)):
        low = q - 1
        for i in range(axes):
            turned = (x[i] & q) != 0
            swap = np.where(turned, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(turned, low, swap)
            x[i] ^= swap
    for i in range(1, axes):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    for q in (1 << k for k in range(bits - 1, 0, -1)):
        flip ^= np.where((x[-1] & q) != 0, q - 1, 0)
    x ^= flip
    # Highest bits of all components first.
    planes = (x[None] >> np.arange(bits - 1, -1, -1)[:, None, None]) & 1
    return np.packbits(planes.reshape(bits * axes, -1).T.astype(np.uint8), axis=1)


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def zone_blocks(vectors: DataFrame, width: int, block: int = BLOCK) -> DataFrame:
    """Cut ``vectors(vec_id, vector array<int>)`` into blocks along a Hilbert curve, each with its box."""
    low, high = vectors.agg(F.min(F.array_min("vector")), F.max(F.array_max("vector"))).first()
    if low is None:
        return vectors.sparkSession.createDataFrame([], BLOCKS)
    if max(-low, high) >= LARGEST:
        raise ValueError(f"components reach from {low} to {high}; exact distances need them between {-LARGEST} and {LARGEST}")

    def key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                grid = ((_matrix(batch.column(1), width).astype(np.int64) - low) << GRID_BITS) // (high - low + 1)
                keys = [row.tobytes() for row in hilbert_keys(grid, GRID_BITS)]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(keys, pa.binary())], ["vec_id", "vector", "place"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, batch.num_rows, block):
                part = batch.slice(begin, block)
                own = _matrix(part.column(1), width)
                columns = [part.column(0), *(pa.array(x.reshape(-1), pa.int32()) for x in (own, own.min(0), own.max(0)))]
                yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays([0, len(x)], x) for x in columns], ["vec_ids", "vectors", "low", "high"])

    # Equal vectors have equal places; the second key spreads them over tasks.
    placed = vectors.mapInArrow(key, "vec_id long, vector array<int>, place binary").repartitionByRange("place", F.xxhash64("vec_id"))
    return placed.sortWithinPartitions("place").select("vec_id", "vector").mapInArrow(cut, BLOCKS)


def candidate_centroids(low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Numbers of the centroids that can be the nearest one to a point of the box."""
    nearest = np.maximum(np.maximum(low - centroids, centroids - high), 0)
    farthest = np.maximum(np.abs(centroids - low), np.abs(centroids - high))
    return np.flatnonzero((nearest**2).sum(1) <= (farthest**2).sum(1).min())


def nearest_centroids(vectors: np.ndarray, low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each vector of a block the nearest centroid, the first of equally near ones, and its exact squared distance."""
    numbers = candidate_centroids(low, high, centroids)
    # Whole numbers of this size are exact in floating point, which multiplies matrices much faster.
    kind = np.float64 if max(np.abs(centroids).max(), np.abs(low).max(), np.abs(high).max()) < 1 << 21 else np.int64
    x, c = vectors.astype(kind), centroids[numbers].astype(kind)
    distances = (x**2).sum(1)[:, None] - 2 * (x @ c.T) + (c**2).sum(1)
    best = distances.argmin(1)
    return numbers[best], distances[np.arange(len(x)), best].astype(np.int64)


def _blocks(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
    for batch in batches:
        for i in range(batch.num_rows):
            ids, vectors, low, high = (column.slice(i, 1).flatten() for column in batch.columns)
            yield ids, vectors.to_numpy().reshape(-1, width).astype(np.int64), low.to_numpy().astype(np.int64), high.to_numpy().astype(np.int64)


def moved_centroids(blocks: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid at the floor of its vectors' mean; one without vectors stays."""
    count, width = centroids.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((count, width + 1), np.int64)
        for _, vectors, low, high in _blocks(batches, width):
            clusters, _ = nearest_centroids(vectors, low, high, centroids)
            for cluster in np.unique(clusters):
                own = vectors[clusters == cluster]
                total[cluster] += [*own.sum(0), len(own)]
        numbers = np.indices(total.shape).reshape(2, -1)
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (*numbers, total.reshape(-1))], ["cluster", "component", "total"])

    parts = blocks.mapInArrow(sums, "cluster long, component long, total long")
    # As many rows as the centroids have components.
    totals = {(r[0], r[1]): int(r[2]) for r in parts.groupBy("cluster", "component").agg(F.sum(F.col("total").cast("decimal(38,0)"))).collect()}
    moved = centroids.copy()
    for cluster in range(count):
        if size := totals.get((cluster, width)):
            moved[cluster] = [totals[cluster, i] // size for i in range(width)]
    return moved


def cluster_vectors(vectors: DataFrame, first: list[list[int]], rounds: int) -> DataFrame:
    """Assign ``vectors(vec_id, vector array<int>)`` to the nearest of the centroids that start at ``first``.

    In each round every vector goes to its nearest centroid by squared Euclidean distance, of equally near ones to the
    first, and every centroid moves to the floor of its vectors' mean; one without vectors stays. Returns
    ``(vec_id, cluster, distance, cluster_inertia, inertia, centroid)`` after a last assignment: the squared distance,
    its sums over the cluster and over all vectors, and the place of the cluster's centroid.

    All vectors must have the length of the centroids and no nulls. Components of 2**27 and more are refused, as their
    distances don't fit into 64 bits. Null and repeated ids are rows like all others. An empty table gives no rows.
    """
    spark = vectors.sparkSession
    result = "vec_id long, cluster int, distance long"
    if not first:
        return spark.createDataFrame([], f"{result}, cluster_inertia long, inertia long, centroid array<long>")
    folder = work_dir(spark, "vector_clusters")
    centroids = np.array(first, np.int64)
    width = centroids.shape[1]
    blocks = write_parquet(zone_blocks(vectors, width), f"{folder}/blocks")
    for _ in range(rounds):
        centroids = moved_centroids(blocks, centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, own, low, high in _blocks(batches, width):
            clusters, distances = nearest_centroids(own, low, high, centroids)
            yield pa.RecordBatch.from_arrays([ids, pa.array(clusters, pa.int32()), pa.array(distances, pa.int64())], ["vec_id", "cluster", "distance"])

    assigned = write_parquet(blocks.mapInArrow(assign, result), f"{folder}/assigned")
    # A row for each centroid.
    inertia = {r[0]: r[1] for r in assigned.groupBy("cluster").agg(F.sum("distance")).collect()}
    rows = [(cluster, own, sum(inertia.values()), centroids[cluster].tolist()) for cluster, own in inertia.items()]
    return assigned.join(F.broadcast(spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid array<long>")), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid"
    )


def whole_vectors(table: DataFrame, width: int, scale: int) -> DataFrame:
    """``(vec_id, vector)`` of the vectors in ``table(vec_id, embedding, ...)`` with ``width`` finite components, scaled and rounded down."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = table.where((F.size("embedding") == width) & finite)
    # What is too large for an int must not wrap around to a small number.
    whole = F.transform("embedding", lambda x: F.greatest(F.least(F.floor(x.cast("double") * scale), F.lit(LARGEST)), F.lit(-LARGEST)).cast("int"))
    return kept.select(F.col("vec_id").cast("long").alias("vec_id"), whole.alias("vector"))


def embedding_clusters(spark, folder: str) -> DataFrame:
    """Cluster the table ``embeddings`` around 16 centroids, in three rounds."""
    vectors = whole_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"), width=64, scale=64)
    seeds = vectors.orderBy(F.sha2(F.concat(F.lit("1:"), F.col("vec_id").cast("string")), 256), "vector").limit(16)
    clusters = cluster_vectors(vectors, [r["vector"] for r in seeds.collect()], rounds=3)
    return clusters.withColumn("centroid_sha256", F.sha2(F.array_join("centroid", ","), 256)).drop("centroid")
