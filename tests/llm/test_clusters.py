"""Centroid clustering against plain exact clustering, and its distance bounds."""

import hashlib
import random

import numpy as np
import pytest

from panelcast.llm.clusters import cluster_vectors, least_distances, pivot_distances, pivot_pairs

SCHEMA = "vec_id long, vector array<long>, cluster string"


def _plain(rows, clusters, rounds, seed):
    """Every distance measured with Python's whole numbers."""
    ordered = sorted(rows, key=lambda r: hashlib.sha256(f"{seed}:{r[0]}".encode()).hexdigest())
    centroids = [list(vector) for _, vector, _ in ordered[:clusters]]

    def assign():
        out = []
        for vec_id, vector, _ in rows:
            gaps = [sum((x - c) ** 2 for x, c in zip(vector, centroid, strict=True)) for centroid in centroids]
            out.append((vec_id, gaps.index(min(gaps)), min(gaps)))
        return out

    for _ in range(rounds):
        own = [[] for _ in centroids]
        for (_, vector, _), (_, cluster, _) in zip(rows, assign(), strict=True):
            own[cluster].append(vector)
        centroids = [[sum(x) // len(x) for x in zip(*vectors, strict=True)] if vectors else centroids[k] for k, vectors in enumerate(own)]
    found = assign()
    inertia = {k: sum(d for _, c, d in found if c == k) for k in range(clusters)}
    sums = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return sorted((i, c, d, inertia[c], sum(inertia.values()), sums[c]) for i, c, d in found)


@pytest.mark.parametrize("spread", [3, 1_000_000])
def test_clusters_match_plain_clustering(spark, spread):
    draw = random.Random(spread)
    middles = [[draw.randint(-9, 9) * spread for _ in range(8)] for _ in range(6)]
    rows = [(k, [x + draw.randint(-spread, spread) for x in draw.choice(middles)], "x") for k in range(400)]
    rows += [(1000 + k, middles[0], None) for k in range(50)]  # copies and ties
    odd = [(2000, None, None), (2001, [1, None, 3, 4, 5, 6, 7, 8], None), (2002, [1, 2], None)]
    table = spark.createDataFrame(rows + odd, SCHEMA).repartition(5)
    found = sorted(tuple(r) for r in cluster_vectors(table, 7, 3, dims=8).collect())
    assert found == _plain(rows, 7, 3, 1)


def test_few_equal_or_no_vectors(spark):
    same = spark.createDataFrame([(k, [1, 2], None) for k in (1, 2, 2)], SCHEMA)
    assert [(r["cluster"], r["distance"]) for r in cluster_vectors(same, 4, dims=2).collect()] == [(0, 0)] * 3
    assert cluster_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


def test_bounds_never_exceed_distances():
    draw = np.random.default_rng(2)
    rows, centroids, pivots = (draw.integers(-200, 200, (n, 16)) for n in (300, 9, 6))
    rows[:9] = centroids
    exact = pivot_distances(rows, centroids)
    bounds = least_distances(pivot_distances(rows, pivots), pivot_distances(centroids, pivots), pivot_pairs(pivots))
    assert (bounds <= exact).all() and bounds.max() > 0.2 * exact.max()
