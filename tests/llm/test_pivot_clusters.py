"""Clustering around centroids against a plain Python version, on made-up vectors."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from niaga.llm import pivot_clusters

ROWS = "vec_id long, embedding array<double>"


def plain_clusters(rows, clusters, rounds, size):
    rows = [(i, [int(np.floor(1024 * x)) for x in v]) for i, v in rows if v is not None and len(v) == size and all(x is not None and np.isfinite(x) for x in v)]
    key = lambda r: hashlib.sha256(f"3:{r[0]}".encode()).hexdigest()
    centroids = [v for _, v in sorted(rows, key=key)[:clusters]]
    square = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda v: min((square(v, c), n) for n, c in enumerate(centroids))
    for _ in range(rounds):
        held = {}
        for _, v in rows:
            held.setdefault(nearest(v)[1], []).append(v)
        centroids = [[sum(x) // len(held[n]) for x in zip(*held[n])] if n in held else c for n, c in enumerate(centroids)]
    return {i: nearest(v)[::-1] for i, v in rows}, centroids


@pytest.mark.parametrize("groups", [1, 5])
def test_clusters_equal_a_plain_version(spark, groups):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(groups, 6))
    rows = [(i, (centres[i % groups] + rng.normal(size=6) * 0.2).tolist()) for i in range(300)]
    rows += [(300 + i, rows[7][1]) for i in range(40)] + [(400, None), (401, [1.0] * 5), (402, [None] * 6), (403, [float("nan")] * 6)]
    found, centroids = pivot_clusters.cluster_vectors(spark.createDataFrame(rows, ROWS), clusters=5, rounds=4, size=6, pivots=4)
    expected, last = plain_clusters(rows, 5, 4, 6)
    assert {r.vec_id: (r.cluster, r.distance) for r in found.collect()} == expected and centroids.tolist() == last


@pytest.mark.parametrize("spread", [1, 1000, 1 << 25])
def test_bounds_hold_the_true_distance(spread):
    rng = np.random.default_rng(5)
    vectors = rng.integers(-spread, spread + 1, (400, 8))
    pivots = pivot_clusters.Pivots(np.vstack([vectors[:5], vectors[:2]]))
    centroids = np.vstack([vectors[:3], rng.integers(-spread, spread + 1, (5, 8))])
    exact = ((vectors[:, None, :] - centroids[None, :, :]) ** 2).sum(axis=2)
    open_ = pivot_clusters.may_be_nearest(pivots.project(vectors), pivots.project(centroids))
    assert open_[exact == exact.min(axis=1, keepdims=True)].all() and len(pivots.points) <= 5 and not open_.all()


def test_odd_and_empty_tables(spark):
    same = spark.createDataFrame([(1, [0.5, 0.5]), (1, [0.5, 0.5]), (None, [0.5, 0.5])], ROWS).withColumn("vector", F.lit(1)).withColumn("cluster", F.lit("x"))
    assert [(r.cluster, r.distance) for r in pivot_clusters.cluster_vectors(same, size=2)[0].collect()] == [(0, 0)] * 3
    assert pivot_clusters.cluster_vectors(same.limit(0), size=2)[0].count() == 0
    with pytest.raises(Exception, match="a vector has a part"):
        pivot_clusters.cluster_vectors(spark.createDataFrame([(1, [1e9, 0.0])], ROWS), size=2)
