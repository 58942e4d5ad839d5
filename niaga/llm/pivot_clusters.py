"""Clusters whole-number vectors around centroids, with most distances only bounded.

The distances from a vector to a few fixed pivots are taken once. They place it as the apex of a simplex
on the pivots (n-simplex projection): a point with one coordinate for each pivot. The distance between two
apexes is never more than that of their vectors, and with one apex mirrored in the pivots' plane it is never
less. So a centroid whose lower bound exceeds another's upper bound cannot be the nearest. The
centroids that are left are compared by their exact distances in whole numbers.

Everything that counts is whole: the same vectors give the same clusters, however they are partitioned.
"""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from niaga.llm.common import read_table, stored

# Tasks get this module with their functions, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Bounds are widened by this share of the lengths they come from, far more than doubles round off.
SLACK = 1e-5
#: Whole-number parts must be below this, so that no sum of squares overflows 64 bits.
LARGEST_PART = 1 << 26


class Pivots:
    """A simplex of pivots and the projection onto it. Pivots in the plane of those before them are left out."""

    def __init__(self, points: np.ndarray):
        self.points, self.base = points[:1].astype(np.int64), np.zeros((1, 0))
        for point in points[1:]:
            apex = self.project(point[None, :])[0]
            if apex[-1] > 0.01 * np.sqrt(((point - self.points[0]).astype(float)**2).sum()):
                self.points = np.vstack([self.points, point])
                self.base = np.vstack([np.column_stack([self.base, np.zeros(len(self.base))]), apex])

    def project(self, vectors: np.ndarray) -> np.ndarray:
        """The apex of each vector: its place in the pivots' plane, then its height above it."""
        squares = np.column_stack([((vectors - p)**2).sum(axis=1) for p in self.points]).astype(float)
        right = (squares[:, :1] - squares[:, 1:] + (self.base[1:]**2).sum(axis=1)) / 2
        inside = np.linalg.solve(self.base[1:], right.T).T if len(self.base) > 1 else right
        return np.column_stack([inside, np.sqrt(np.maximum(squares[:, 0] - (inside**2).sum(axis=1), 0))])


def may_be_nearest(apexes: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """For each vector and centroid, whether the bounds leave it open that the centroid is the nearest."""
    inside = ((apexes[:, None, :-1] - centroids[None, :, :-1])**2).sum(axis=2)
    height, other = apexes[:, None, -1], centroids[None, :, -1]
    slack = SLACK * (np.sqrt((apexes**2).sum(axis=1))[:, None] + np.sqrt((centroids**2).sum(axis=1)))
    lower, upper = np.sqrt(inside + (height - other)**2) - slack, np.sqrt(inside + (height + other)**2) + slack
    return lower <= upper.min(axis=1, keepdims=True)


def assign(vectors: np.ndarray, apexes: np.ndarray, centroids: np.ndarray, pivots: Pivots) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's nearest centroid, of equally near ones the first, and its exact squared distance."""
    cluster, distance = np.zeros(len(vectors), np.int64), np.full(len(vectors), np.iinfo(np.int64).max)
    for number, open_ in enumerate(may_be_nearest(apexes, pivots.project(centroids)).T):
        at = np.flatnonzero(open_)
        exact = ((vectors[at] - centroids[number])**2).sum(axis=1)
        nearer = exact < distance[at]
        cluster[at[nearer]], distance[at[nearer]] = number, exact[nearer]
    return cluster, distance


def matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1) if len(column) else np.empty((0, 0))


def whole_vectors(table: DataFrame, id_column: str, vector_column: str, size: int, scale: int) -> DataFrame:
    """(vec_id, vector): vectors of ``size`` finite parts, each part ``floor(scale * x)``."""
    usable = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    vector = F.col(vector_column).cast("array<double>")
    return table.where((F.size(vector) == size) & F.forall(vector, usable)).select(
        F.col(id_column).alias("vec_id"), F.transform(vector, lambda x: F.when(F.abs(x) * scale < LARGEST_PART, F.floor(x * scale).cast("int")).otherwise(
            F.raise_error(F.lit(f"a vector has a part of {LARGEST_PART} / {scale} or more")))).alias("vector"))


def start_vectors(vectors: DataFrame, n: int, seed: int) -> np.ndarray:
    """The ``n`` vectors whose ids have the smallest hashes, in that order; equal hashes go by the parts."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    return np.array([r.vector for r in vectors.orderBy(order, "vector").limit(n).collect()], np.int64)


def cluster_vectors(table: DataFrame, clusters: int = 8, rounds: int = 10, size: int = 64, scale: int = 1024, pivots: int = 12, seed: int = 3,
                    id_column: str = "vec_id", vector_column: str = "embedding") -> tuple[DataFrame, np.ndarray]:
    """(vec_id, cluster, distance) of each usable vector, and the final centroids.

    Parts are turned into whole numbers by ``floor(scale * x)``. Every round assigns each vector to its nearest
    centroid by squared distance, ties to the smaller number, and moves each centroid to the floor of its
    vectors' mean; one without vectors stays. Null vectors, those of another size and those with null or
    non-finite parts take no part. Repeated rows count as often as they come. With fewer vectors
    than ``clusters`` each starts its own; without any the result is empty. Parts too large for exact 64-bit sums raise an error.
    """
    vectors = stored(whole_vectors(table, id_column, vector_column, size, scale), "whole-vectors")
    start = start_vectors(vectors, max(clusters, pivots), seed)
    centroids = start[:clusters]
    simplex = Pivots(start[:pivots]) if len(start) else None

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apexes = simplex.project(matrix(batch["vector"]).astype(np.int64))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(apexes), pa.list_(pa.float64()))], [*batch.schema.names, "apex"])

    id_type = vectors.schema["vec_id"].dataType.simpleString()
    placed = stored(vectors.mapInArrow(project, f"vec_id {id_type}, vector array<int>, apex array<double>"), "placed-vectors")

    def nearest(batch: pa.RecordBatch, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        parts = matrix(batch["vector"]).astype(np.int64)
        return parts, *assign(parts, matrix(batch["apex"]), centroids, simplex)

    for _ in range(rounds if len(start) else 0):
        def sums(batches: Iterator[pa.RecordBatch], centroids: np.ndarray = centroids) -> Iterator[pa.RecordBatch]:
            total = np.zeros((len(centroids), size + 1), np.int64)
            for batch in batches:
                parts, cluster, _ = nearest(batch, centroids)
                for number in range(len(centroids)):
                    own = parts[cluster == number]
                    total[number] += np.append(own.sum(axis=0), len(own))
            at = np.indices(total.shape)
            yield pa.RecordBatch.from_arrays([pa.array(a.ravel()) for a in (*at, total)], ["cluster", "part", "total"])

        total = np.zeros((len(centroids), size + 1), object)
        for r in placed.select("vector", "apex").mapInArrow(sums, "cluster long, part long, total long").groupBy("cluster", "part").agg(
                F.sum("total").alias("total")).collect():
            total[r.cluster, r.part] = r.total
        # Python's whole numbers, so the floor is exact.
        centroids = np.array([[p // t[-1] for p in t[:-1]] if t[-1] else c for t, c in zip(total, centroids)], np.int64)

    def final(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, cluster, distance = nearest(batch, centroids)
            yield pa.RecordBatch.from_arrays([batch["vec_id"], pa.array(cluster, pa.int32()), pa.array(distance)], ["vec_id", "cluster", "distance"])

    return stored(placed.mapInArrow(final, f"vec_id {id_type}, cluster int, distance long"), "clusters"), centroids


def embedding_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Per embedding: its cluster, how far it is from the centroid, the clusters' inertia, and the centroid's digest."""
    found, centroids = cluster_vectors(read_table(spark, root, "embeddings"))
    # One row for each centroid.
    inertia = {r.cluster: r.inertia for r in found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [(n, inertia.get(n, 0), sum(inertia.values()), hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest())
               for n, c in enumerate(centroids)]
    digests = spark.createDataFrame(digests, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(digests), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
