"""Quartile and equal-width bins, right-closed like the business rules require.

``ntile``, ``width_bucket`` and ``Bucketizer`` are left-closed or rank-based,
so bins are found by comparing a value with edges computed per group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from niaga.functions.text import as_col
from niaga.operators.common import join_null_safe
from niaga.session import fresh_folder

QUARTILES = [0.25, 0.5, 0.75]


def quartile_edges(df: DataFrame, value: str, by: list[str], approx_accuracy: int | None = None,
                   name: str = "edges") -> DataFrame:
    """Per group, the 25th, 50th and 75th percentiles with linear interpolation.

    Exact ``percentile`` keeps a count per distinct value in each group; for
    very large groups pass ``approx_accuracy`` (relative rank error 1/accuracy)."""
    v = F.col(value).cast("double")
    if approx_accuracy is None:
        agg = F.percentile(v, QUARTILES)
    else:
        agg = F.percentile_approx(v, QUARTILES, approx_accuracy)
    if by:
        return df.groupBy(*by).agg(agg.alias(name))
    return df.agg(agg.alias(name))


def ranged_quartile_edges(df: DataFrame, value: str, by: list[str], name: str = "edges") -> DataFrame:
    """The edges of ``quartile_edges``, without a task that holds all values of a group.

    Distinct values are counted and cut into ranges, which tasks sort. The ranges' sizes tell which of them hold an
    edge, and only those are looked into. Groups without a value have no row.
    """
    spark = df.sparkSession
    counts = df.select(*by, F.col(value).cast("double").alias("_v")).where("_v is not null").groupBy(*by, "_v").agg(F.count(F.lit(1)).alias("_n"))
    path = fresh_folder(spark, "value-ranges")
    counts.repartitionByRange(*by, "_v").withColumn("_range", F.spark_partition_id()).write.parquet(path)
    ranges = spark.read.parquet(path)
    whole = Window.partitionBy(*by, F.lit(0))
    earlier = whole.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = ranges.groupBy(*by, "_range").agg(F.sum("_n").alias("_size")).withColumns(
        {"_before": F.coalesce(F.sum("_size").over(earlier), F.lit(0)), "_last": F.sum("_size").over(whole) - 1})
    # Each edge lies between two places in the order, or at one.
    places = F.array(*[end(F.col("_last") * F.lit(q)) for q in QUARTILES for end in (F.floor, F.ceil)])
    within = lambda start, n: lambda place: (place >= start) & (place < start + n)
    asked = sizes.withColumn("_places", F.filter(F.array_distinct(places), within(F.col("_before"), F.col("_size")))).where(F.size("_places") > 0)
    in_range = Window.partitionBy(*by, "_range").orderBy("_v").rowsBetween(Window.unboundedPreceding, -1)
    found = join_null_safe(ranges, asked.drop("_size"), [*by, "_range"]).withColumn("_start", F.col("_before") + F.coalesce(F.sum("_n").over(in_range), F.lit(0)))
    found = found.select(*by, "_v", "_last", F.explode(F.filter("_places", within(F.col("_start"), F.col("_n")))).alias("_place"))
    at = found.groupBy(*by, "_last").agg(F.map_from_entries(F.collect_list(F.struct("_place", "_v"))).alias("_at"))

    def edge(q: float) -> Column:
        place = F.col("_last") * F.lit(q)
        low, high = (F.element_at("_at", end(place)) for end in (F.floor, F.ceil))
        return F.when(low == high, low).otherwise((F.ceil(place) - place) * low + (place - F.floor(place)) * high)

    return at.select(*by, F.array(*map(edge, QUARTILES)).alias(name))


def quartile_bin(value: Column | str, edges: Column | str) -> Column:
    """0..3: right-closed bins at the edges, the first holding the minimum; with
    repeated edges a value takes the lowest bin that holds it."""
    v, e = as_col(value).cast("double"), as_col(edges)
    return (F.when(v <= e[0], 0).when(v <= e[1], 1).when(v <= e[2], 2).otherwise(3)).cast("int")


def equal_width_bin(value: Column | str, lo: Column | str, hi: Column | str) -> Column:
    """1..4 by four equal-width right-closed bins from lo to hi; the first holds
    lo; a constant column (lo == hi) gets 2."""
    v, lo, hi = as_col(value).cast("double"), as_col(lo).cast("double"), as_col(hi).cast("double")
    step = (hi - lo) / F.lit(4.0)
    return (F.when(lo == hi, 2)
            .when(v <= lo + step, 1)
            .when(v <= lo + step * 2, 2)
            .when(v <= lo + step * 3, 3)
            .otherwise(4)).cast("int")


def with_quartile_bin(df: DataFrame, value: str, by: list[str], out: str,
                      approx_accuracy: int | None = None, ranged: bool = False) -> DataFrame:
    """Add ``out`` = quartile bin 0..3 of ``value`` within each ``by`` group.

    The edges are aggregated and joined back, so no task has to sort all rows of a group;
    without ``by`` they are a scalar subquery. ``ranged`` is for groups with more distinct values
    than a task can hold."""
    edges = ranged_quartile_edges(df, value, by, "_edges") if ranged else quartile_edges(df, value, by, approx_accuracy, name="_edges")
    if not by:
        return df.withColumn(out, quartile_bin(value, edges.scalar()))
    return df.join(edges, by).withColumn(out, quartile_bin(value, "_edges")).drop("_edges")
