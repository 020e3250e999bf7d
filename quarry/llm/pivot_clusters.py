"""Cluster vectors around centroids, with a table of distances to fixed pivots.

Vectors become integers, so distances and means are exact and a result does not depend on how rows
are spread. The distance of every vector to a few pivots is computed once and stored beside it. By
the triangle inequality, a centroid is at least as far from a vector as their distances to any
pivot differ; only centroids that this bound leaves in question are compared component by component.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.arith import exact_sum
from quarry.session import cut_lineage

#: Components below this size keep squared distances of up to 512 components within 64 bits.
LARGEST = 2**26


def integer_vectors(
    vectors: DataFrame, size: int, scale: int, id_col: str, vector_col: str
) -> DataFrame:
    """``id_col`` and ``v``, the rounded-down integers of every usable vector's components."""
    scaled = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale))
    # Missing components give null here, and NaN is larger than any number.
    whole = F.forall(
        vector_col, lambda x: F.coalesce(F.abs(x.cast("double") * scale) < LARGEST, F.lit(False))
    )
    usable = vectors.where((F.size(vector_col) == size) & whole)
    return usable.select(id_col, scaled.cast("array<int>").alias("v"))


def far_apart(points: np.ndarray, n: int) -> np.ndarray:
    """``n`` of ``points``: the first, then always the one farthest from those chosen."""
    chosen = [0]
    nearest = np.full(len(points), np.inf)
    while len(chosen) < min(n, len(points)):
        nearest = np.minimum(nearest, squared_distances(points, points[chosen[-1]]))
        chosen.append(int(nearest.argmax()))
    return points[chosen]


def squared_distances(points: np.ndarray, one: np.ndarray) -> np.ndarray:
    apart = points - one
    return np.einsum("ij,ij->i", apart, apart)


def nearest_centroids(
    points: np.ndarray, to_pivots: np.ndarray, centroids: np.ndarray, pivots: np.ndarray
) -> tuple[np.ndarray, np.ndarray, int]:
    """Nearest centroid of each point (of equals, the first), its squared distance, and the number
    of exact distances it took.

    ``to_pivots`` holds each point's distances to the pivots.
    """
    bound = np.zeros((len(points), len(centroids)))
    for n, pivot in enumerate(pivots):
        from_pivot = np.sqrt(squared_distances(centroids, pivot))
        np.maximum(bound, np.abs(to_pivots[:, n, None] - from_pivot), out=bound)
    # Square roots are rounded; the bound gives way by more than that.
    bound = np.maximum(bound * (1 - 1e-9) - 1e-6, 0) ** 2
    cluster = bound.argmin(axis=1)
    apart = points - centroids[cluster]
    distance = np.einsum("ij,ij->i", apart, apart)
    tried, compared = cluster.copy(), len(points)
    for n, centroid in enumerate(centroids):
        open_ = np.flatnonzero((bound[:, n] <= distance) & (tried != n))
        compared += len(open_)
        found = squared_distances(points[open_], centroid)
        better = (found < distance[open_]) | (found == distance[open_]) & (n < cluster[open_])
        cluster[open_[better]] = n
        distance[open_[better]] = found[better]
    return cluster, distance, compared


def _matrix(column: pa.Array, size: int, kind: type) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size).astype(kind)


def cluster_vectors(
    vectors: DataFrame,
    clusters: int = 16,
    rounds: int = 3,
    size: int = 64,
    scale: int = 64,
    n_pivots: int = 6,
    seed: int = 1,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> tuple[DataFrame, list[list[int]]]:
    """Every usable vector's ``id_col``, ``cluster`` and squared ``distance``; and the centroids.

    A vector is usable if it has ``size`` components, all of them finite numbers that are below
    2**26 after scaling; others are left out. The first centroids are the vectors whose ids, after
    the seed, have the smallest SHA-256; fewer vectors than ``clusters`` make fewer centroids, and
    none make an empty result. Each round moves every centroid that has vectors to their mean,
    rounded down. Repeated rows count each time, and a null id counts as an empty one. Besides ids
    and vectors no columns are read. Only sums per cluster reach the driver.
    """
    spark = vectors.sparkSession
    points = integer_vectors(vectors, size, scale, id_col, vector_col)
    ident = F.coalesce(F.col(id_col).cast("string"), F.lit(""))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), ident), 256)
    first = points.orderBy(order, "v").limit(clusters).collect()
    id_type = vectors.schema[id_col].dataType.simpleString()
    if not first:
        return spark.createDataFrame([], f"`{id_col}` {id_type}, cluster int, distance long"), []
    centroids = np.array([r["v"] for r in first], np.int64)
    pivots = far_apart(centroids, n_pivots)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = _matrix(batch.column(1), size, np.int64)
            far = np.sqrt(np.stack([squared_distances(own, p) for p in pivots], axis=1))
            ends = pa.array(np.arange(len(own) + 1) * len(pivots), pa.int32())
            lists = pa.ListArray.from_arrays(ends, pa.array(far.ravel()))
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], ["id", "v", "to_pivots"])

    table = points.mapInArrow(measure, f"id {id_type}, v array<int>, to_pivots array<double>")
    table = cut_lineage(table)

    def assign(batch: pa.RecordBatch, centroids: np.ndarray) -> tuple:
        own = _matrix(batch.column("v"), size, np.int64)
        far = _matrix(batch.column("to_pivots"), len(pivots), np.float64)
        return own, *nearest_centroids(own, far, centroids, pivots)[:2]

    def add_up(centroids: np.ndarray):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            count = np.zeros(len(centroids), np.int64)
            total = np.zeros(centroids.shape, np.int64)
            for batch in batches:
                own, cluster, _ = assign(batch, centroids)
                count += np.bincount(cluster, minlength=len(centroids))
                for n in np.unique(cluster):
                    total[n] += own[cluster == n].sum(axis=0)
            used = np.flatnonzero(count)
            yield pa.RecordBatch.from_pydict(
                {
                    "cluster": pa.array(used, pa.int32()),
                    "n": pa.array(count[used]),
                    "total": pa.array(total[used].tolist(), pa.list_(pa.int64())),
                }
            )

        return run

    for _ in range(rounds):
        parts = table.mapInArrow(add_up(centroids), "cluster int, n long, total array<long>")
        sums = parts.groupBy("cluster").agg(
            F.sum("n"), *(F.sum(F.col("total")[i].cast("decimal(38,0)")) for i in range(size))
        )
        centroids = centroids.copy()
        for cluster, n, *total in sums.collect():
            centroids[cluster] = [int(t) // n for t in total]

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, cluster, distance = assign(batch, centroids)
            columns = [batch.column("id"), pa.array(cluster, pa.int32()), pa.array(distance)]
            yield pa.RecordBatch.from_arrays(columns, [id_col, "cluster", "distance"])

    labelled = table.mapInArrow(label, f"`{id_col}` {id_type}, cluster int, distance long")
    return labelled, centroids.tolist()


def describe_clusters(labelled: DataFrame, centroids: list[list[int]]) -> DataFrame:
    """``labelled`` with its cluster's ``centroid`` and ``cluster_inertia``, the sum of the squared
    distances in it, and ``inertia``, their sum over all clusters."""
    spark = labelled.sparkSession
    labelled = cut_lineage(labelled)
    sums = labelled.groupBy("cluster").agg(exact_sum("distance")).collect()
    total = sum(s for _, s in sums)
    rows = [(cluster, centroids[cluster], s, total) for cluster, s in sums]
    schema = "cluster int, centroid array<long>, cluster_inertia long, inertia long"
    return labelled.join(F.broadcast(spark.createDataFrame(rows, schema)), "cluster")
