"""Checks of uploaded sales reports before their lines are loaded: their own totals, and reports that were sent before."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from niaga.functions import text
from niaga.operators import reports
from niaga.operators.common import join_null_safe

TOTAL = "decimal(28,2)"
LINE = ["invoice_date", "customer_id", "customer_name", "sku", "series_num", "qty_packs", "amount"]


def reconcile_reports(cells: DataFrame) -> DataFrame:
    """What each Total row of a direct report states for each SKU, and what the report's lines add up to.

    A Total row closes the rows after the one before it. ``cells`` are those of ``reports.direct_report_cells``;
    ``balanced`` is false where a stated value is missing or is no number.
    """
    filled = reports.non_empty(cells)
    heads = reports.direct_sku_headers(cells).select(*reports.SHEET, F.col("c").alias("col"), F.col("header").alias("sku_header"))
    below = filled.join(reports.direct_layout(cells).select(*reports.SHEET, "header_row"), reports.SHEET).where(F.col("row") > F.col("header_row"))
    totals = below.where((F.col("col") == 1) & (F.col("value") == "Total")).select(*reports.SHEET, "row").distinct()
    lines = reports.unpivot_direct_report(cells).select(*reports.SHEET, "row", "col", "qty_packs", "amount")
    # A sheet's rows in order: a line belongs to the next Total row.
    following = Window.partitionBy(*reports.SHEET).orderBy("row").rowsBetween(0, Window.unboundedFollowing)
    placed = (lines.unionByName(totals.withColumn("total_row", F.col("row")), allowMissingColumns=True)
              .withColumn("total_row", F.first("total_row", ignorenulls=True).over(following)).where("col is not null"))
    sums = placed.groupBy(*reports.SHEET, F.col("total_row").alias("row"), "col").agg(
        F.sum("qty_packs").alias("line_packs"), F.sum("amount").alias("line_amount"))
    said = lambda name, shift: filled.select(*reports.SHEET, "row", (F.col("col") - shift).alias("col"), F.col("value").try_cast(TOTAL).alias(name))
    at = [*reports.SHEET, "row", "col"]
    found = totals.join(heads, reports.SHEET).join(said("stated_packs", 0), at, "left").join(said("stated_amount", 1), at, "left").join(sums, at, "left")
    own = lambda name: F.coalesce(name, F.lit(0)).cast(TOTAL)
    equal = (F.col("stated_packs") == own("line_packs")) & (F.col("stated_amount") == own("line_amount"))
    return found.select("file_name", "row", "col", "sku_header", "stated_packs", "stated_amount", own("line_packs").alias("line_packs"),
                        own("line_amount").alias("line_amount"), F.coalesce(equal, F.lit(False)).alias("balanced"))


def resent_reports(waiting: DataFrame, history: DataFrame, share: float = 0.5) -> DataFrame:
    """Waiting reports and other reports, waiting or stored, that hold at least ``share`` of their lines.

    Both tables have a channel and the columns of ``LINE``; ``waiting`` names its reports by file_name, the sales history by
    source_file. Lines are equal if all their values are, without white space around texts. Equal lines are counted
    first, so two reports share as many of a line as the one with fewer has.
    """
    same = {c: text.unicode_trim(c) for c in ("customer_id", "customer_name", "sku", "series_num")}
    count = lambda lines, file, stored: lines.withColumns(same).where(F.col(file).isNotNull()).groupBy("channel", F.col(file).alias("file"), *LINE).agg(
        F.count(F.lit(1)).alias("n")).withColumn("stored", F.lit(stored))
    new = count(waiting, "file_name", False)
    every = new.unionByName(count(history, "source_file", True))
    size = every.groupBy("channel", "file", "stored").agg(F.sum("n").alias("lines"))
    other = every.withColumnsRenamed({"file": "other_file", "stored": "other_stored", "n": "other_n"})
    both = join_null_safe(other, new.drop("stored"), ["channel", *LINE]).where(F.col("other_stored") | (F.col("file") != F.col("other_file")))
    shared = F.least("n", "other_n")
    pairs = both.groupBy("channel", "file", "other_file", "other_stored").agg(
        F.sum(shared).alias("shared_lines"), F.sum(F.coalesce("amount", F.lit(0)) * shared).cast(TOTAL).alias("shared_amount"))
    sizes = size.withColumnsRenamed({"file": "other_file", "stored": "other_stored", "lines": "other_lines"})
    found = pairs.join(size.where(~F.col("stored")).drop("stored"), ["channel", "file"]).join(sizes, ["channel", "other_file", "other_stored"])
    return found.where(F.col("shared_lines") >= F.col("lines") * share).select(
        "channel", F.col("file").alias("file_name"), "other_file", "other_stored", "lines", "other_lines", "shared_lines", "shared_amount")
