"""Chart documents: assembly from flat chart rows, upsert, lookups and the
validation and serving of dashboard requests.

A document is stored as a row (surface, graph_type, category, dt_range,
to_date, from_date, process_date, json_file). Chart tables stay flat until
``records_to_json`` and ``charts_to_json`` nest them as the last step. A document
with data of each company is stored in parts, one row per company, so that no
task or row has to hold all companies; clients append the parts' lists.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from niaga.config import DEFAULT, Settings
from niaga.functions import calendar as C
from niaga.operators.common import join_null_safe

DOC_KEY = ["surface", "graph_type", "category", "dt_range", "to_date", "from_date", "process_date"]
PRESET_RANGES = ["6_month", "3_month", "1_month"]
CATEGORIES = {"direct": "non_indo", "chain": "indo"}
SURFACES = ["web", "mobile"]

# Web document descriptions per channel, in publication order (spelling as clients expect).
WEB_GRAPHS_DIRECT = [
    "top_performing_location", "top_performing_companies", "top_performing_product",
    "all provinces within city", "map chart all citie at each province level",
    "map chart all companies at each city level", "doughnut graph company level",
    "bar_chart top performing location", "bar_chart top performing company",
    "all companies wihtin one city level", "bar_com_weeks",
]
WEB_GRAPHS_CHAIN = [
    "top_performing_companies", "top_performing_product", "all proinces within city",
    "map chart all citie at each province level", "map chart all companies at each city level",
    "doughnut graph company level", "bar_chart top performing location", "bar_chart top performing company",
    "all companies wihtin one city level", "bar_com_weeks",
]
MOBILE_GRAPHS = [
    "mobile bar monthly country data", "mobile bar monthly province data", "mobile bar monthly city data",
    "mobile bar monthly companies data", "bar_com_weeks",
]
RFM_GRAPHS_WEB = ["insight_location", "Insight_Company", "insight_series", "insight_city_filter"]
RFM_GRAPHS_MOBILE = ["insight_mobile_companies"]


def category_of(channel: Column) -> Column:
    return F.when(channel == "direct", "non_indo").when(channel == "chain", "indo")


def channel_of(category: Column) -> Column:
    return F.when(category == "non_indo", "direct").when(category == "indo", "chain")


def part_key(names: list[str]) -> Column:
    """Names a part of a document by the JSON list of some columns' values; empty for a whole document."""
    return F.to_json(F.array(*names), {"ignoreNullFields": "false"}) if names else F.lit("")


def _json(*fields: Column | str) -> Column:
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def records_to_json(rows: DataFrame, group: list[str], record: list[str | Column], sort: list[str],
                    description: str, extra: dict[str, Column] | None = None,
                    filter_links: str | None = None, part: list[str] | None = None) -> DataFrame:
    """Nest flat rows into one JSON document per ``group``, or one part of it per value of the ``part``
    columns: {graph_description, filter_links?, <extra>, output: [records]}.

    Each record is serialised once (null fields kept), so records may hold
    maps; records are ordered by ``sort``."""
    extra = extra or {}
    g = rows.withColumn("part", part_key(part or [])).groupBy(*group, "part").agg(
        F.array_sort(F.collect_list(F.struct(F.struct(*sort).alias("k"), _json(*record).alias("v"))))
        .alias("_items"), *[v.alias(k) for k, v in extra.items()])
    fields = [F.lit(description).alias("graph_description")]
    if filter_links is not None:
        fields.append(F.lit(filter_links).alias("filter_links"))
    output = F.concat(F.lit('{"output":['), F.array_join(F.transform("_items", lambda x: x["v"]), ","), F.lit("]}"))
    return g.select(*group, "part", F.lit(description).alias("graph_type"),
                    _merged(_json(*fields, *extra), output).alias("json_file"))


def _merged(first: Column, second: Column) -> Column:
    """One JSON object with the fields of two, neither of them empty."""
    return F.concat(F.substring(first, F.lit(1), F.length(first) - 1), F.lit(","), F.substring(second, F.lit(2), F.length(second)))


def charts_to_json(charts: DataFrame, group: list[str], description: str, part: list[str] | None = None,
                   under: str | None = None) -> DataFrame:
    """One JSON document, or part, per row, as clients draw it: {graph_description, labels, datasets}.

    ``under`` names a column whose value becomes the key of an object with the labels and datasets."""
    chart = F.struct("labels", "datasets")
    if under:
        chart = F.create_map(F.coalesce(under, F.lit("")), chart)
    doc = _merged(_json(F.lit(description).alias("graph_description")), F.to_json(chart, {"ignoreNullFields": "false"}))
    return charts.select(*group, part_key(part or []).alias("part"), F.lit(description).alias("graph_type"),
                         doc.alias("json_file"))


def as_documents(docs: DataFrame, surface: str, process_date: dt.date, from_date: str = "",
                 to_date: str = "") -> DataFrame:
    """Stored-document rows from assembled documents keyed by channel and dt_range."""
    return docs.select(
        F.lit(surface).alias("surface"), "graph_type", category_of(F.col("channel")).alias("category"),
        "dt_range", F.lit(to_date).alias("to_date"), F.lit(from_date).alias("from_date"),
        F.lit(process_date).alias("process_date"), "part", "json_file")


# ---- upsert -------------------------------------------------------------------------

def upsert_documents(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Stored documents after the batch: the batch's documents replace all parts of
    stored documents with the same key; among repeats of a part the json_file
    sorting last wins. Empty dates stay empty strings."""
    def norm(df):
        df = df.withColumns({"to_date": F.coalesce("to_date", F.lit("")),
                             "from_date": F.coalesce("from_date", F.lit(""))})
        if "part" not in df.columns:
            df = df.withColumn("part", F.lit(""))
        return df.select(*DOC_KEY, "part", "json_file")
    batch = norm(batch)
    kept = join_null_safe(norm(stored), batch.select(*DOC_KEY).distinct(), DOC_KEY, "left_anti")
    g = kept.unionByName(batch).groupBy(*DOC_KEY, "part").agg(
        F.max(F.struct(F.col("json_file").isNotNull().alias("_nn"), "json_file")).alias("_w"))
    return g.select(*DOC_KEY, "part", F.col("_w.json_file").alias("json_file"))


# ---- lookups ------------------------------------------------------------------------

def latest_documents(docs: DataFrame) -> DataFrame:
    """Newest preset documents per (surface, category, dt_range) and newest
    segment documents per surface; identical rows once."""
    preset = docs.where(F.col("surface").isin(SURFACES) & F.col("category").isin("non_indo", "indo")
                        & F.col("dt_range").isin(PRESET_RANGES))
    # A few dates are found first and joined, so the documents' texts are not gathered by their few keys.
    keys = ["surface", "category", "dt_range"]
    preset = preset.join(preset.groupBy(*keys).agg(F.max("process_date").alias("process_date")),
                         [*keys, "process_date"], "left_semi").where(F.col("to_date") == "")
    rfm = docs.where(F.col("surface").isin(SURFACES) & (F.col("category") == "rfm"))
    rfm = rfm.join(rfm.groupBy("surface").agg(F.max("process_date").alias("process_date")),
                   ["surface", "process_date"], "left_semi")
    cols = ["surface", "category", "dt_range", "process_date", "graph_type", "json_file"]
    return preset.select(*cols).unionByName(rfm.select(*cols)).distinct()


def stored_range(docs: DataFrame, surface: str, category: str, from_date: str, to_date: str) -> DataFrame:
    return docs.where((F.col("surface") == surface) & (F.col("category") == category.lower())
                      & (F.col("to_date") == to_date) & (F.col("from_date") == from_date))


# ---- requests -------------------------------------------------------------------------

def request_rejection(settings: Settings = DEFAULT) -> Column:
    """Reason a dashboard request is invalid, or null; checks in order."""
    cat = F.lower(F.col("category"))
    fd, td = F.col("from_date"), F.col("to_date")
    f_empty, t_empty = fd == "", td == ""
    f_date, t_date = C.parse_iso_date(fd), C.parse_iso_date(td)
    return (F.when(~F.coalesce(F.col("surface").isin(SURFACES), F.lit(False)), "unknown surface")
            .when(~F.coalesce(cat.isin("non_indo", "indo", "rfm"), F.lit(False)), "unknown category")
            .when(cat == "rfm", F.lit(None))
            .when(f_empty != t_empty, "half range")
            .when(f_empty & t_empty & ~F.coalesce(F.col("date_range").isin(PRESET_RANGES), F.lit(False)),
                  "unknown range")
            .when(~f_empty & ~t_empty & (f_date.isNull() | t_date.isNull()), "bad date")
            .when(~f_empty & ~t_empty & (f_date > t_date), "reversed range"))


def reject_bad_requests(requests: DataFrame) -> DataFrame:
    return (requests.withColumn("reason", request_rejection()).where(F.col("reason").isNotNull())
            .select("request_id", "reason"))


def serve_dashboard_requests(requests: DataFrame, docs: DataFrame) -> DataFrame:
    """Resolve each request: rejected, preset (newest stored set), cached
    (stored custom range) or compute."""
    req = requests.withColumns({"reason": request_rejection(), "_cat": F.lower(F.col("category"))})
    out_cols = ["request_id", "status", "graph_type", "process_date", "json_file"]

    def nulls(df, status):
        return df.select("request_id", F.lit(status).alias("status"), F.lit(None).cast("string").alias("graph_type"),
                         F.lit(None).cast("date").alias("process_date"), F.lit(None).cast("string").alias("json_file"))

    rejected = nulls(req.where(F.col("reason").isNotNull()), "rejected")
    valid = req.where(F.col("reason").isNull())
    is_preset = (F.col("_cat") == "rfm") | ((F.col("from_date") == "") & (F.col("to_date") == ""))
    latest = latest_documents(docs).withColumn("_range", F.when(F.col("category") == "rfm", F.lit("*"))
                                               .otherwise(F.col("dt_range")))
    preset = valid.where(is_preset).withColumn(
        "_range", F.when(F.col("_cat") == "rfm", F.lit("*")).otherwise(F.col("date_range")))
    p = preset.join(latest, (preset["surface"] == latest["surface"]) & (preset["_cat"] == latest["category"])
                    & (preset["_range"] == latest["_range"]), "left").select(
        "request_id", F.lit("preset").alias("status"), latest["graph_type"], latest["process_date"],
        latest["json_file"])
    custom = valid.where(~is_preset)
    stored = docs.select(F.col("surface").alias("_s"), F.col("category").alias("_c"), F.col("to_date").alias("_t"),
                         F.col("from_date").alias("_f"), "graph_type", "process_date", "json_file").distinct()
    c = custom.join(stored, (custom["surface"] == stored["_s"]) & (custom["_cat"] == stored["_c"])
                    & (custom["to_date"] == stored["_t"]) & (custom["from_date"] == stored["_f"]), "left")
    c = c.select("request_id", F.when(F.col("_s").isNotNull(), "cached").otherwise("compute").alias("status"),
                 "graph_type", "process_date", "json_file")
    return rejected.select(*out_cols).unionByName(p.select(*out_cols)).unionByName(c.select(*out_cols))


def custom_range_changes(docs: DataFrame, load: DataFrame) -> DataFrame:
    """(surface, category, from_date, to_date, new_lines, dropped) of each stored custom range.

    ``new_lines`` counts the load's lines of its channel in the range, both ends included, and ``dropped`` tells
    whether there are any; dates that are no dates count none. Lines are counted per day and added up over the
    days, so a range takes two lookups: up to its end, less up to the day before its start.
    """
    ranges = docs.where(F.col("dt_range") == "custom_date").select("surface", "category", "from_date", "to_date").distinct()
    ranges = ranges.withColumns({"_before": F.date_sub(C.parse_iso_date("from_date"), 1), "_last": C.parse_iso_date("to_date")})
    daily = load.groupBy(category_of(F.col("channel")).alias("category"), F.col("invoice_date").alias("day")).agg(F.count(F.lit(1)).alias("n"))
    asked = [ranges.select("category", F.col(c).alias("day"), F.lit(0).cast("long").alias("n")) for c in ("_before", "_last")]
    days = daily.unionByName(asked[0]).unionByName(asked[1]).where(F.col("day").isNotNull()).groupBy("category", "day").agg(F.sum("n").alias("n"))
    # One row for each day of the calendar that is asked for or has lines.
    so_far = days.select("category", "day", F.sum("n").over(Window.partitionBy("category").orderBy("day")).alias("so_far"))
    up_to = lambda name: so_far.select("category", F.col("day").alias(f"_{name}"), F.col("so_far").alias(name))
    found = ranges.join(up_to("before"), ["category", "_before"], "left").join(up_to("last"), ["category", "_last"], "left")
    new = F.greatest(F.coalesce(F.col("last") - F.col("before"), F.lit(0)), F.lit(0)).cast("long")
    return found.select("surface", "category", "from_date", "to_date", new.alias("new_lines"), (new > 0).alias("dropped"))


def stale_custom_ranges(docs: DataFrame, load: DataFrame) -> DataFrame:
    """The documents of all custom ranges that a load makes stale: it has a line of their channel inside their range."""
    keys = ["surface", "category", "from_date", "to_date"]
    stale = custom_range_changes(docs, load).where("dropped").select(*keys)
    return (docs.where(F.col("dt_range") == "custom_date").join(stale, keys, "left_semi")
            .select("surface", "graph_type", "category", "from_date", "to_date", "process_date").distinct())
