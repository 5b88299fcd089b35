"""Centroid clustering of whole-number vectors, with distance bounds from Ptolemy's inequality."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.session import materialize, ship_package, work_path

#: Components may be this large: squared distances then fit 64 bits for vectors of up to 64 components.
LARGEST = 2**27
#: Relative room for rounding in the bounds; distances themselves are exact.
_SLACK = 1e-9
#: Vectors handled at once in a task.
_SLICE = 2048


def _squared(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact squared distances of paired rows."""
    gap = left - right
    return np.einsum("ij,ij->i", gap, gap)


def pivot_distances(rows: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The distance of every row to every pivot."""
    return np.sqrt(np.stack([_squared(rows, pivot) for pivot in pivots], axis=1).astype(float))


def pivot_pairs(pivots: np.ndarray) -> list[tuple[int, int, float]]:
    """Each pivot with the one farthest from it, and their distance; pivots that all coincide give no pair."""
    apart = pivot_distances(pivots, pivots)
    pairs = {(min(k, far), max(k, far)) for k, far in enumerate(apart.argmax(axis=1)) if apart[k, far] > 0}
    return [(int(p), int(s), apart[p, s]) for p, s in sorted(pairs)]


def least_distances(rows: np.ndarray, centroids: np.ndarray, pairs: list[tuple[int, int, float]]) -> np.ndarray:
    """Lower bounds of all distances between two tables, from their distances to the pivots.

    For any two points x and c and pivots p and s, Ptolemy's inequality gives
    d(x, c) * d(p, s) >= |d(x, p) * d(c, s) - d(x, s) * d(c, p)|. Rounding can
    only make a bound smaller than that.
    """
    bound = np.zeros((len(rows), len(centroids)))
    for p, s, apart in pairs:
        one, other = np.outer(rows[:, p], centroids[:, s]), np.outer(rows[:, s], centroids[:, p])
        np.maximum(bound, (np.abs(one - other) - _SLACK * (one + other)) / apart, out=bound)
    return bound * (1 - _SLACK)


def nearest(rows: np.ndarray, bounds: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of every row (ties to the smaller number) and the exact squared distance to it.

    The centroid of the least bound is measured first; only those whose bound
    doesn't exceed that distance are measured too.
    """
    least = bounds**2
    known = _squared(rows, centroids[least.argmin(axis=1)])
    row, column = np.nonzero(least <= known[:, None])
    distance = np.full(bounds.shape, np.iinfo(np.int64).max)
    distance[row, column] = _squared(rows[row], centroids[column])
    cluster = distance.argmin(axis=1)
    return cluster, distance[np.arange(len(rows)), cluster]


def cluster_vectors(vectors: DataFrame, clusters: int = 16, rounds: int = 3, dims: int = 64, seed: int = 1) -> DataFrame:
    """One row per vector: vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256.

    ``vectors`` holds vec_id and ``vector``, an array of whole numbers; null
    vectors, those with a null component and those of other than ``dims``
    components take no part. The first centroids are the vectors whose
    "seed:vec_id" has the smallest SHA-256. Each round assigns all vectors to
    the nearest centroid by squared Euclidean distance, ties to the smaller
    number, then moves each centroid to the floor of its vectors' exact mean;
    one without vectors stays. A last assignment follows. The inertias sum the
    squared distances of the cluster and of all vectors; the checksum is that
    of the centroid's components joined by commas. Fewer vectors than clusters
    give fewer clusters, none give no rows; repeated rows count each time. A
    component beyond 2^27 is an error, as distances would not stay exact.

    The first centroids also serve as pivots. A vector's distances to them are
    stored beside it once and bound its distance to any later centroid, so few
    distances are measured. No vector is ever shuffled: a round is one pass
    that returns a sum per cluster and component.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    usable = vectors.where((F.size("vector") == dims) & F.forall("vector", lambda x: x.isNotNull()))
    usable = usable.select("vec_id", F.col("vector").cast("array<long>").alias("vector"))
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = usable.orderBy(draw, "vector").limit(clusters).collect()
    result = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"
    if not first:
        return spark.createDataFrame([], result)
    pivots = np.array([row["vector"] for row in first], np.int64)
    pairs = pivot_pairs(pivots)

    def matrix(column: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
        return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = matrix(batch["vector"], dims)
            if len(rows) and max(rows.max(), -rows.min()) > LARGEST:
                raise ValueError(f"a vector has a component beyond {LARGEST}")
            cached = pa.array(list(pivot_distances(rows, pivots)), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["vector"], cached], ["vec_id", "vector", "to_pivots"])

    table = usable.mapInArrow(measure, "vec_id long, vector array<long>, to_pivots array<double>")
    stored = materialize(table, work_path(spark, "pivot_distances"))

    def assigned(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[tuple]:
        """Ids, vectors, clusters and distances, slice by slice."""
        to_pivots = pivot_distances(centroids, pivots)
        for batch in batches:
            for start in range(0, batch.num_rows, _SLICE):
                part = batch.slice(start, _SLICE)
                rows = matrix(part["vector"], dims)
                bounds = least_distances(matrix(part["to_pivots"], len(pivots)), to_pivots, pairs)
                yield part["vec_id"], rows, *nearest(rows, bounds, centroids)

    def moved(centroids: np.ndarray) -> np.ndarray:
        def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = np.zeros((len(centroids), dims + 1), np.int64)  # the last column counts
            for _, rows, cluster, _ in assigned(batches, centroids):
                np.add.at(sums, cluster, np.hstack([rows, np.ones((len(rows), 1), np.int64)]))
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(sums.size)), pa.array(sums.ravel())], ["cell", "total"])

        totals = stored.mapInArrow(add_up, "cell long, total long").groupBy("cell").agg(F.sum("total").alias("total"))
        sums = np.zeros(len(centroids) * (dims + 1), np.int64)
        for row in totals.collect():  # one number per cluster and component
            sums[row["cell"]] = row["total"]
        sums = sums.reshape(len(centroids), dims + 1)
        return np.where(sums[:, -1:] > 0, sums[:, :-1] // np.maximum(sums[:, -1:], 1), centroids)

    centroids = pivots
    for _ in range(rounds):
        centroids = moved(centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, _, cluster, distance in assigned(batches, centroids):
            columns = [ids, pa.array(cluster.astype(np.int32)), pa.array(distance)]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "cluster", "distance"])

    final = materialize(stored.mapInArrow(assign, "vec_id long, cluster int, distance long"), work_path(spark, "clusters"))
    inertias = {row["cluster"]: row["sum"] for row in final.groupBy("cluster").agg(F.sum("distance").alias("sum")).collect()}
    summary = [
        (k, inertias[k], sum(inertias.values()), sha256(",".join(str(x) for x in centroids[k]).encode()).hexdigest()) for k in sorted(inertias)
    ]
    per_cluster = spark.createDataFrame(summary, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return final.join(F.broadcast(per_cluster), "cluster").select(*(c.split()[0] for c in result.split(", ")))
