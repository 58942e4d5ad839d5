"""Enrichment, de-duplication and validation of sales lines.

The history lookup of ``drop_already_loaded`` uses only the batch's
invoice-date span of the sales table and compares distinct history keys,
null-safely, with the batch lines. A load passes only that span of its store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from niaga.functions import text
from niaga.operators.common import join_null_safe

LINE_KEY = ["invoice_date", "sku", "series_num", "amount", "customer_name"]


def direct_locations(current: DataFrame) -> DataFrame:
    """One direct master row per id: that with the smallest name, address and city."""
    return (current.where(F.col("indo_type") == "NON_INDO").groupBy("customer_id")
            .agg(F.min(F.struct("customer_name", "customer_address", "city", "province", "shop_type",
                                "latitude", "longitude")).alias("_m")))


def chain_locations(current: DataFrame) -> DataFrame:
    """One chain master row per name: that with the greatest id, then city."""
    return (current.where(F.col("indo_type") == "INDO").groupBy("customer_name")
            .agg(F.max(F.struct("customer_id", "city", "province", "shop_type", "latitude", "longitude")).alias("_m")))


def enrich_direct_sales(lines: DataFrame, current: DataFrame) -> DataFrame:
    """Left join on customer id to the direct master rows; one master row per id, so lines are never multiplied."""
    out = lines.join(direct_locations(current), "customer_id", "left")
    return out.withColumns({
        "city": F.coalesce(F.col("_m.city"), F.lit("CITY NA")),
        "province": F.col("_m.province"), "shop_type": F.col("_m.shop_type"),
        "customer_address": F.col("_m.customer_address"),
        "latitude": F.col("_m.latitude"), "longitude": F.col("_m.longitude"),
    }).drop("_m")


def enrich_chain_sales(lines: DataFrame, current: DataFrame) -> DataFrame:
    """Exact, case-sensitive DC-name lookup in the chain master rows."""
    out = lines.join(chain_locations(current), "customer_name", "left")
    return out.withColumns({
        "city": F.coalesce(F.col("_m.city"), F.lit("CITY NA")),
        "province": F.col("_m.province"), "shop_type": F.col("_m.shop_type"),
        "latitude": F.col("_m.latitude"), "longitude": F.col("_m.longitude"),
    }).drop("_m")


def has_no_known_city() -> F.Column:
    """Whether a line's city is null or 'CITY NA'."""
    return F.col("city").isNull() | (F.col("city") == "CITY NA")


def locate_stored_sales(lines: DataFrame, master: DataFrame) -> DataFrame:
    """Stored lines, with the master's location where theirs was unknown and ``located`` telling which these are.

    Master rows without a city locate nothing. Chain names match without the white space around them. Every line stays
    as one line, and all other columns stay as they are. Only lines without a known city are joined to the master.
    """
    known = master.where(F.col("city") != "CITY NA")
    place = lambda address: F.struct("_m.city", "_m.province", "_m.shop_type", address.alias("customer_address"), "_m.latitude", "_m.longitude")
    places = (direct_locations(known).select(F.lit("direct").alias("_channel"), F.col("customer_id").alias("_key"),
                                             place(F.col("_m.customer_address")).alias("_place"))
              .unionByName(chain_locations(known).select(F.lit("chain").alias("_channel"), F.col("customer_name").alias("_key"),
                                                         place(F.lit(None).cast("string")).alias("_place"))))
    key = F.when(F.col("channel") == "direct", F.col("customer_id")).when(F.col("channel") == "chain", text.unicode_trim("customer_name"))
    out = lines.where(has_no_known_city()).withColumn("_ask", key).join(places, (F.col("channel") == F.col("_channel")) & (F.col("_ask") == F.col("_key")), "left")
    located = F.col("_place").isNotNull()
    new = {c: F.when(located, F.col(f"_place.{c}")).otherwise(F.col(c))
           for c in ("city", "province", "shop_type", "customer_address", "latitude", "longitude")}
    out = out.withColumns(new | {"located": located}).select(*lines.columns, "located")
    return lines.where(~has_no_known_city()).withColumn("located", F.lit(False)).unionByName(out)


def unknown_customers(direct_lines: DataFrame | None, chain_lines: DataFrame | None,
                      current: DataFrame) -> DataFrame:
    """Direct ids and chain DC names the current master lacks (non-empty only)."""
    parts = []
    if direct_lines is not None:
        ids = direct_lines.select(F.col("customer_id").alias("customer")).where(
            F.col("customer").isNotNull() & (F.col("customer") != "")).distinct()
        known = current.where(F.col("indo_type") == "NON_INDO").select(F.col("customer_id").alias("customer"))
        parts.append(ids.join(known, "customer", "left_anti").select(F.lit("direct").alias("channel"), "customer"))
    if chain_lines is not None:
        names = chain_lines.select(F.col("customer_name").alias("customer")).where(
            F.col("customer").isNotNull() & (F.col("customer") != "")).distinct()
        known = current.where(F.col("indo_type") == "INDO").select(F.col("customer_name").alias("customer"))
        parts.append(names.join(known, "customer", "left_anti").select(F.lit("chain").alias("channel"), "customer"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def date_span(batch: DataFrame):
    row = batch.agg(F.min("invoice_date").alias("lo"), F.max("invoice_date").alias("hi")).first()
    return row["lo"], row["hi"]


def flag_already_loaded(batch: DataFrame, history: DataFrame) -> DataFrame:
    """Add ``already_loaded``: the history holds a line of the same channel with
    equal (invoice_date, sku, series_num, amount, customer_name), nulls equal."""
    lo, hi = date_span(batch)
    keys = ["channel", *LINE_KEY]
    hist = history
    if lo is not None:
        hist = hist.where(F.col("invoice_date").between(F.lit(lo), F.lit(hi)) | F.col("invoice_date").isNull())
    # Keep only history rows whose key occurs in the batch before de-duplicating them: the batch
    # is one upload, so the semi join is usually broadcast and the history is read once.
    batch_keys = batch.select(*keys).distinct()
    seen = join_null_safe(hist.select(*keys), batch_keys, keys, "left_semi").distinct().withColumn("_seen", F.lit(True))
    out = join_null_safe(batch, seen, keys, "left")
    return out.withColumn("already_loaded", F.coalesce("_seen", F.lit(False))).drop("_seen")


def invalid_sales(lines: DataFrame) -> DataFrame:
    """Lines with a negative quantity or a missing key field, with the first reason."""
    reason = (F.when(F.col("qty_packs") < 0, "negative quantity")
              .when(F.col("sku").isNull(), "missing sku")
              .when(F.col("series_num").isNull(), "missing series")
              .when(F.col("customer_name").isNull(), "missing name")
              .when(F.col("invoice_date").isNull(), "missing invoice date")
              .when(F.col("system_date").isNull(), "missing load date"))
    return lines.withColumn("reason", reason).where(F.col("reason").isNotNull())


def reloaded_lines(lines: DataFrame) -> DataFrame:
    """(line key, load date) pairs loaded after the key's first load, with copies."""
    keys = ["channel", *LINE_KEY]
    per = lines.groupBy(*keys, "system_date").agg(F.count(F.lit(1)).alias("copies"))
    out = per.withColumn("first_load", F.min("system_date").over(Window.partitionBy(*keys)))
    return out.where(F.col("system_date") > F.col("first_load")).select(
        "channel", "invoice_date", "sku", "series_num", "amount", "customer_name", "first_load", "system_date",
        F.col("copies").cast("bigint").alias("copies"))


def clean_sales_history(lines: DataFrame) -> DataFrame:
    """The sales history without lines that a later load stored again: per line
    key (nulls equal) only the rows of its first load date stay, repeats within
    that load included. Rows without a load date are kept as they are."""
    keys = ["channel", *LINE_KEY]
    first = F.min("system_date").over(Window.partitionBy(*keys))
    out = lines.withColumn("_first_load", first)
    return out.where(F.col("system_date").isNull() | (F.col("system_date") == F.col("_first_load"))).drop("_first_load")
