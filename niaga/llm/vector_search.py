"""Nearest neighbours by inner product, with multi-probe hashing.

Each table hashes vectors by where they fall along a few random directions (p-stable hashing). A
near vector often lies just across the border of a bucket, so a query also visits the neighbouring
buckets, those first whose borders are nearest to it. All candidates found are ranked by their exact
inner products. Inner products become distances by one more component, which gives all vectors the
length of the longest.

Equal vectors are searched once, as one, with their lowest ids. A bucket's vectors and the queries
that visit it are both cut into parts of about ``PART_ROWS``, so that no task holds more. If a query's buckets hold too few vectors, it is compared with all of them.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from niaga.llm.common import read_table
from niaga.session import reliable_checkpoint

# Tasks get this module with their functions, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PART_ROWS = 2048
HITS = "query long, found long, score double, first_id long"


class Hashes:
    """``tables`` sets of ``directions`` random directions, cut into steps of ``width`` times the longest length."""

    def __init__(self, size: int, longest: float, tables: int, directions: int, width: float, probes: int, seed: int = 7):
        random = np.random.default_rng(seed)
        self.longest, self.probes, self.tables = longest, probes, tables
        self.axes = random.normal(size=(tables, size + 1, directions)) / (width * longest)
        self.shifts = random.uniform(size=(tables, directions))
        self.moves = np.array(list(product((-2, -1, 0, 1, 2), repeat=directions)))

    def _places(self, vectors: np.ndarray, last: np.ndarray) -> np.ndarray:
        return np.einsum("nd,tdk->tnk", np.column_stack([vectors, last]), self.axes) + self.shifts[:, None, :]

    def _cells(self, steps: np.ndarray) -> np.ndarray:
        """One number for a table and its steps along the directions."""
        cell = np.arange(self.tables).reshape(-1, *[1] * (steps.ndim - 2)) + np.zeros(steps.shape[:-1], np.int64)
        for k in range(steps.shape[-1]):
            cell = cell * 8191 + steps[..., k].astype(np.int64)
        return cell

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """The bucket of each vector in each table: an array (vectors, tables)."""
        rest = np.sqrt(np.maximum(self.longest**2 - (vectors**2).sum(axis=1), 0))
        return self._cells(np.floor(self._places(vectors, rest))).T

    def visits(self, queries: np.ndarray) -> np.ndarray:
        """The buckets that each query visits, in each table those with the nearest borders."""
        queries = queries * (self.longest / np.linalg.norm(queries, axis=1, keepdims=True))
        places = self._places(queries, np.zeros(len(queries)))
        home = np.floor(places)
        above = (places - home)[:, :, None, :]
        far = np.where(self.moves < 0, above - self.moves - 1, np.where(self.moves > 0, self.moves - above, 0))
        order = np.argsort((far**2).sum(axis=-1), axis=-1, kind="stable")[..., :self.probes]
        return self._cells(home[:, :, None, :] + self.moves[order]).transpose(1, 0, 2).reshape(len(queries), -1)


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy().reshape(len(column), -1).astype(float) if len(column) else np.empty((0, 0))


def usable_vectors(table: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """(vec_id, key, vector): those without null or non-finite parts that are not zero."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    vectors = table.select(F.col(id_column).cast("long").alias("vec_id"), F.col(vector_column).cast("array<double>").alias("vector"))
    vectors = vectors.where(F.col("vec_id").isNotNull() & F.forall("vector", finite) & F.exists("vector", lambda x: x != 0))
    return vectors.select("vec_id", F.xxhash64("vector").alias("key"), "vector")


def search_cells(stored: DataFrame, queries: DataFrame, keep: int) -> DataFrame:
    """The ``keep`` best of each query in each cell: (query, found, score, first_id).

    Both tables have (cell, key, vector), ``stored`` also first_id. Both sides of large cells are cut into
    parts, and each two parts are compared by themselves.
    """
    count = lambda rows, name: rows.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / PART_ROWS).cast("int").alias(name))
    own = lambda parts: F.pmod(F.xxhash64("key", "cell"), F.col(parts)).cast("int")
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.col(parts) - 1))
    sizes = reliable_checkpoint(count(stored, "stored_parts").join(count(queries, "query_parts"), "cell"))
    stored = stored.join(sizes, "cell").select(
        "cell", own("stored_parts").alias("part"), every("query_parts").alias("query_part"), "key", "first_id", "vector")
    queries = queries.join(sizes, "cell").select(
        "cell", every("stored_parts").alias("part"), own("query_parts").alias("query_part"), "key", "vector")

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        asked, found, scores, firsts = [], [], [], []
        if len(left) and len(right):
            have, first, of = matrix(left["vector"]), left["first_id"].to_numpy(), left["key"].to_numpy()
            want, ask = matrix(right["vector"]), right["key"].to_numpy()
            for at in range(0, len(want), 512):
                products = want[at:at + 512] @ have.T
                for key, row in zip(ask[at:at + 512], products):
                    # Ties with the last one that fits count too, so that the lowest ids can win.
                    least = np.partition(row, len(row) - keep)[len(row) - keep] if len(row) > keep else -np.inf
                    best = np.flatnonzero(row >= least)
                    best = best[np.lexsort((first[best], -row[best]))][:keep]
                    asked.append(np.full(len(best), key)), found.append(of[best]), scores.append(row[best]), firsts.append(first[best])
        join = lambda parts, kind: pa.array(np.concatenate(parts) if parts else np.empty(0), kind)
        return pa.table({"query": join(asked, pa.int64()), "found": join(found, pa.int64()),
                         "score": join(scores, pa.float64()), "first_id": join(firsts, pa.int64())})

    return stored.groupBy("cell", "part", "query_part").cogroup(queries.groupBy("cell", "part", "query_part")).applyInArrow(compare, HITS)


def nearest(table: DataFrame, is_query: str, n_nearest: int = 20, id_column: str = "vec_id", vector_column: str = "embedding",
            tables: int = 2, directions: int = 2, width: float = 1.0, probes: int = 15) -> DataFrame:
    """(query_id, rank, vec_id, score): for each row that meets ``is_query``, the nearest other rows.

    Nearest means the largest inner product; ties go to the smaller id. Vectors that are null, zero
    or hold null or non-finite parts take no part. If the others differ in size, that is an error. Repeated
    ids are kept apart only by their vectors. The defaults suit vectors without clusters, which need
    a wide search; with clusters, more ``directions`` make buckets smaller and the search shorter.
    """
    vectors = reliable_checkpoint(usable_vectors(table, id_column, vector_column).distinct())
    shape = vectors.agg(F.count(F.lit(1)).alias("n"), F.max(F.size("vector")).alias("size"), F.min(F.size("vector")).alias("least"),
                        F.max(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x)).alias("longest")).first()
    if shape["size"] != shape["least"]:
        raise ValueError(f"vectors must have one size, but have {shape['least']} to {shape['size']} parts")
    hashes = Hashes(shape["size"] or 1, float(np.sqrt(shape["longest"] or 1)), tables, directions, width, probes)
    # Of equal vectors, the lowest ids are all that any query can need: its own may be one of them.
    rank = F.row_number().over(Window.partitionBy("key").orderBy("vec_id"))
    classes = reliable_checkpoint(vectors.withColumn("rank", rank).where(F.col("rank") <= n_nearest + 1).groupBy("key")
                                  .agg(F.array_sort(F.collect_list("vec_id")).alias("ids"), F.first("vector").alias("vector")))
    asking = vectors.where(is_query).select("vec_id", "key")
    asked = classes.join(asking.select("key").distinct(), "key", "left_semi")

    def cells(of_queries: bool):
        def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = (hashes.visits if of_queries else hashes.buckets)(matrix(batch["vector"]))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(found), pa.list_(pa.int64()))], [*batch.schema.names, "cells"])
        return deal

    kinds = "key long, vector array<double>"
    stored = classes.select("key", "vector", F.get("ids", F.lit(0)).alias("first_id"))
    hits = search_cells(
        stored.mapInArrow(cells(False), f"{kinds}, first_id long, cells array<long>").withColumn("cell", F.explode("cells")).drop("cells"),
        asked.select("key", "vector").mapInArrow(cells(True), f"{kinds}, cells array<long>").withColumn("cell", F.explode("cells")).drop("cells"),
        n_nearest + 1)
    best = reliable_checkpoint(best_ids(hits, classes, n_nearest + 1))
    enough = min(n_nearest + 1, shape["n"])
    short = reliable_checkpoint(asked.join(best.where(F.size("best") >= enough).select(F.col("query").alias("key")), "key", "left_anti")
                                .select("key", "vector"))
    if not short.isEmpty():
        parts = -(-shape["n"] // PART_ROWS)
        every = F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
        hits = search_cells(stored.withColumn("cell", F.pmod(F.xxhash64("key"), F.lit(parts)).cast("int")),
                            short.withColumn("cell", every), n_nearest + 1)
        best = best.join(short.select(F.col("key").alias("query")), "query", "left_anti").unionByName(best_ids(hits, classes, n_nearest + 1))
    others = F.slice(F.filter("best", lambda b: b["vec_id"] != F.col("query_id")), 1, n_nearest)
    return (asking.select(F.col("vec_id").alias("query_id"), F.col("key").alias("query")).join(best, "query")
            .select("query_id", F.posexplode(others).alias("at", "b"))
            .select("query_id", (F.col("at") + 1).alias("rank"), "b.vec_id", "b.score"))


def best_ids(hits: DataFrame, classes: DataFrame, keep: int) -> DataFrame:
    """(query, best): each query's ``keep`` nearest rows as (vec_id, score), from the hits of all its cells."""
    top = lambda *order: F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), *order))
    hits = (hits.groupBy("query", "found", "first_id").agg(F.max("score").alias("score"))
            .withColumn("rank", top("first_id")).where(F.col("rank") <= keep))
    rows = (hits.join(classes.select(F.col("key").alias("found"), "ids"), "found").select("query", "score", F.explode("ids").alias("vec_id"))
            .withColumn("rank", top("vec_id")).where(F.col("rank") <= keep))
    best = F.array_sort(F.collect_list(F.struct("rank", "vec_id", "score")))
    return rows.groupBy("query").agg(best.alias("best"))


def similar_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest other embeddings of every twentieth one."""
    return nearest(read_table(spark, root, "embeddings"), "vec_id % 20 = 0")
