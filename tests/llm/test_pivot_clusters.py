"""Clusters against a plain search through all centroids."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from quarry.llm import pivot_clusters, queries


def plain_clusters(vectors, clusters=16, rounds=3, size=64):
    """``{id: (cluster, distance)}`` and centroids of (id, components) pairs."""
    kept = [
        (i, [math.floor(64 * float(x)) for x in v])
        for i, v in vectors
        if v is not None
        and len(v) == size
        and all(x is not None and math.isfinite(x) for x in v)
    ]
    kept.sort(key=lambda r: (hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in kept[:clusters]]

    def nearest(v):
        far = [sum((a - b) ** 2 for a, b in zip(v, c, strict=True)) for c in centroids]
        return far.index(min(far)), min(far)

    for _ in range(rounds):
        own = [nearest(v)[0] for _, v in kept]
        for n in range(len(centroids)):
            group = [v for (_, v), c in zip(kept, own, strict=True) if c == n]
            if group:
                centroids[n] = [sum(x) // len(group) for x in zip(*group, strict=True)]
    return sorted((i, *nearest(v)) for i, v in kept), centroids


def test_given_vectors(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    vectors = spark.read.parquet(f"{root}/embeddings.parquet").select("vec_id", "embedding")
    expected, centroids = plain_clusters(vectors.collect())
    found = queries.vector_clusters(spark, root).collect()
    assert sorted(tuple(r[:3]) for r in found) == expected
    assert {r["inertia"] for r in found} == {sum(d for *_, d in expected)}
    for r in found:
        text = ",".join(map(str, centroids[r["cluster"]]))
        assert r["centroid_sha256"] == hashlib.sha256(text.encode()).hexdigest()
        assert r["cluster_inertia"] == sum(d for _, c, d in expected if c == r["cluster"])


def test_odd_vectors(spark):
    rng = np.random.default_rng(3)
    data = [(n, rng.integers(-3, 3, 4).astype(float).tolist()) for n in range(60)]
    data += [(n, [0.5, 0.5, -0.01, 0.0]) for n in (3, 3, 70, 71)]
    data += [(80, None), (81, []), (82, [1.0, None, 1.0, 1.0]), (83, [1.0] * 5)]
    data += [(84, [math.nan, 0.0, 0.0, 0.0]), (85, [0.0, math.inf, 0.0, 0.0])]
    schema = "vec_id long, embedding array<double>, cluster string, distance string, v string"
    vectors = spark.createDataFrame([(*row, "x", "y", "z") for row in data], schema)
    labelled, centroids = pivot_clusters.cluster_vectors(vectors, clusters=5, size=4, n_pivots=3)
    expected, means = plain_clusters(data, clusters=5, size=4)
    assert sorted(tuple(r) for r in labelled.collect()) == expected and centroids == means
    few = vectors.where("vec_id in (1, 2)")
    assert len(pivot_clusters.cluster_vectors(few, size=4)[1]) == 2
    huge = spark.createDataFrame([(1, [1e30] * 4)], "vec_id long, embedding array<double>")
    for empty in (vectors.where("false"), huge):
        labelled, centroids = pivot_clusters.cluster_vectors(empty, size=4)
        assert pivot_clusters.describe_clusters(labelled, centroids).collect() == []


@pytest.mark.parametrize("seed", range(5))
def test_pivots_spare_comparisons_and_change_nothing(seed):
    rng = np.random.default_rng(seed)
    centres = rng.integers(-500, 500, (12, 8))
    points = (centres[:, None] + rng.integers(-20, 20, (12, 50, 8))).reshape(-1, 8)
    pivots = pivot_clusters.far_apart(centres, 4)
    far = np.sqrt(np.stack([pivot_clusters.squared_distances(points, p) for p in pivots], axis=1))
    cluster, distance, compared = pivot_clusters.nearest_centroids(points, far, centres, pivots)
    every = ((points[:, None] - centres) ** 2).sum(axis=2)
    assert (cluster == every.argmin(axis=1)).all() and (distance == every.min(axis=1)).all()
    assert compared < every.size / 3
