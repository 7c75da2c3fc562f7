"""Cluster vectors around centroids, skipping most distances by Ptolemy's inequality.

For any two pivots p and q, the distance of a vector x to a centroid c is at least
|d(x,p) d(c,q) - d(x,q) d(c,p)| / d(p,q).  The pivots never change, so a vector's distances to them are
computed once and stored with it.  In every round a vector is compared exactly with the centroid of the
least bound, and then only with those whose bound does not exceed that distance.  Bounds are lowered by more
than their rounding error, so the result is that of comparing everything.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracksmith.llm.storage import stored
from tracksmith.llm.vectors import LARGEST_LONG, usable, whole_numbers

CLUSTERS, ROUNDS, LENGTH = 40, 5, 64
PIVOT_PAIRS = 8
SLACK = 1e-9  # relative; sums of a few hundred products of doubles err by less than 1e-12

POINT = "key long, point array<int>, to_pivots array<double>"


def distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Distances of every row of ``points`` to every one of ``others``."""
    return np.sqrt(np.stack([((points - o) ** 2).sum(1) for o in others], 1).astype(np.float64))


def pivot_pairs(candidates: np.ndarray, pairs: int = PIVOT_PAIRS) -> np.ndarray:
    """Rows of ``candidates`` in pairs, each pair the farthest apart of those left; none of equal rows."""
    apart = distances(candidates, candidates)
    chosen = []
    while len(chosen) < 2 * pairs and apart.max(initial=0) > 0:
        pair = np.unravel_index(apart.argmax(), apart.shape)
        chosen.extend(pair)
        apart[pair, :] = apart[:, pair] = 0
    return candidates[chosen]


def lower_bounds(to_pivots: np.ndarray, centroids: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """For every point and centroid, a number that their distance is never below."""
    bounds = np.zeros((len(to_pivots), len(centroids)))
    of_centroids = distances(centroids, pivots) if len(pivots) else None
    for i in range(0, len(pivots), 2):
        apart = distances(pivots[i : i + 1], pivots[i + 1 : i + 2])[0, 0]
        one = to_pivots[:, i, None] * of_centroids[None, :, i + 1]
        other = to_pivots[:, i + 1, None] * of_centroids[None, :, i]
        np.maximum(bounds, (np.abs(one - other) - SLACK * (one + other)) / apart, out=bounds)
    return bounds


def nearest_centroids(
    points: np.ndarray, to_pivots: np.ndarray, centroids: np.ndarray, pivots: np.ndarray
) -> tuple[np.ndarray, np.ndarray, int]:
    """Each point's nearest centroid (the smaller number of equally near ones), its squared distance, and the
    number of distances computed."""
    bounds = lower_bounds(to_pivots, centroids, pivots)
    cluster = bounds.argmin(1)
    best = ((points - centroids[cluster]) ** 2).sum(1)
    computed = len(points)
    squares = bounds**2 * (1 - SLACK)
    for c in range(len(centroids)):
        left = np.flatnonzero((squares[:, c] <= best) & (cluster != c))
        distance = ((points[left] - centroids[c]) ** 2).sum(1)
        nearer = (distance < best[left]) | ((distance == best[left]) & (c < cluster[left]))
        cluster[left[nearer]], best[left[nearer]] = c, distance[nearer]
        computed += len(left)
    return cluster, best, computed


def _lists(rows: np.ndarray, kind) -> pa.Array:
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(rows.ravel().astype(kind)))


def _with_pivot_distances(pivots: np.ndarray, length: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = whole_numbers(batch.column(1), length)
            to_pivots = distances(points, pivots) if len(pivots) else np.zeros((len(points), 0))
            columns = [batch.column(0), _lists(points, np.int32), _lists(to_pivots, np.float64)]
            yield pa.RecordBatch.from_arrays(columns, ["key", "point", "to_pivots"])

    return run


def _assigned(batch: pa.RecordBatch, centroids: np.ndarray, pivots: np.ndarray) -> tuple:
    points = batch.column("point").flatten().to_numpy().astype(np.int64).reshape(batch.num_rows, -1)
    to_pivots = batch.column("to_pivots").flatten().to_numpy().reshape(batch.num_rows, -1)
    return points, *nearest_centroids(points, to_pivots, centroids, pivots)[:2]


def _cluster_sums(centroids: np.ndarray, pivots: np.ndarray) -> Callable:
    """The number and the component sums of each cluster's points in this task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, sums = np.zeros(len(centroids), np.int64), np.zeros(centroids.shape, np.int64)
        for batch in batches:
            points, cluster, _ = _assigned(batch, centroids, pivots)
            n += np.bincount(cluster, minlength=len(centroids))
            np.add.at(sums, cluster, points)
        used = np.flatnonzero(n)
        columns = [pa.array(used.astype(np.int32)), pa.array(n[used]), _lists(sums[used], np.int64)]
        yield pa.RecordBatch.from_arrays(columns, ["cluster", "n", "sums"])

    return run


def _clusters(centroids: np.ndarray, pivots: np.ndarray) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, cluster, distance = _assigned(batch, centroids, pivots)
            columns = [batch.column("key"), pa.array(cluster.astype(np.int32)), pa.array(distance)]
            yield pa.RecordBatch.from_arrays(columns, ["key", "cluster", "distance"])

    return run


def _moved(points: DataFrame, centroids: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Centroids replaced by the floored mean of their points; those without points stay."""
    sums = [F.sum(F.get("sums", F.lit(i))) for i in range(centroids.shape[1])]
    in_tasks = points.mapInArrow(_cluster_sums(centroids, pivots), "cluster int, n long, sums array<long>")
    centroids = centroids.copy()
    for cluster, n, *totals in in_tasks.groupBy("cluster").agg(F.sum("n"), *sums).collect():
        centroids[cluster] = [total // n for total in totals]
    return centroids


def cluster_vectors(
    spark: SparkSession, vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", length: int = LENGTH
) -> tuple[DataFrame, np.ndarray]:
    """(key, cluster, squared distance) of every usable vector of ``length`` components, and the centroids.

    Centroids start as the vectors whose keys have the smallest digests.
    """
    kept = vectors.where(usable(vector) & (F.size(vector) == length)).select(F.col(key).cast("long").alias("key"), vector)
    digest = F.sha2(F.concat(F.lit("2:"), F.col("key").cast("string")), 256)
    first = kept.where(F.col("key").isNotNull()).orderBy(digest, vector).limit(CLUSTERS).select(vector).collect()
    centroids = whole_numbers([row[0] for row in first], length)
    if not first:
        return spark.createDataFrame([], "key long, cluster int, distance long"), centroids
    pivots = pivot_pairs(centroids)
    points = stored(spark, kept.mapInArrow(_with_pivot_distances(pivots, length), POINT), "pivot_distances", "zstd")
    for _ in range(ROUNDS):
        centroids = _moved(points, centroids, pivots)
    return points.mapInArrow(_clusters(centroids, pivots), "key long, cluster int, distance long"), centroids


def vector_clusters(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Every usable vector's cluster and squared distance, with the sums of distances and a digest of the centroid.

    Components are rounded down to 1/256 and held within +-262,144.  Left out are NULL vectors, vectors with
    NULL or non-finite components, and those without exactly 64.  Repeated rows count as often as they
    occur; a vector without a key is clustered but never a first centroid, so a table without keys gives no
    rows.  Sums beyond a long are reported as the largest long.
    """
    spark = vectors.sparkSession
    assigned, centroids = cluster_vectors(spark, vectors, key, vector)
    assigned = stored(spark, assigned, "clusters")
    sums = {c: int(s) for c, s in assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)"))).collect()}
    inertia = min(sum(sums.values()), LARGEST_LONG)
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    rows = [(c, min(s, LARGEST_LONG), inertia, digests[c]) for c, s in sums.items()]
    of_clusters = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(of_clusters), "cluster").select(
        F.col("key").alias(key), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
