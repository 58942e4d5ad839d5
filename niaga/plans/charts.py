"""The charts that clients draw, as flat rows: one for each dataset, with its labels, values and colours.

The figures come from the chart tables. Rows are nested into JSON only to be stored, one document part for each chart.
The longest arrays have an entry for each company, as the chart of all companies shows them side by side.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from niaga.config import DEFAULT, Settings
from niaga.operators import dimensions, rfm, rollups, series
from niaga.operators import documents as D
from niaga.operators.rollups import WK
from niaga.sources.store import SalesStore

#: Measures of a segment's charts, as clients name them: recency, revenue, mean line age and number of purchases.
SEGMENT_MEASURES = {"Time(Dark)": "time_dark", "Sales": "sales", "Time(Light)": "time_light", "Purchase": "purchase"}


def _datasets(rows: DataFrame, surface: str, graph_type: str, label: str | None, at: str, name: Column | str,
              chart: str | None = None) -> DataFrame:
    """A row for each value of ``label`` in each ``chart``, with its points in the order of ``at``."""
    column = lambda c: F.col(c) if c else F.lit("")
    name = F.col(name) if isinstance(name, str) else name
    points = F.array_sort(F.collect_list(F.struct(F.col(at).alias("at"), name.alias("name"), F.col("amount_million").alias("value"))))
    drawn = rows.groupBy(*WK, column(chart).alias("chart"), column(label).alias("label")).agg(points.alias("p"))
    return drawn.select(F.lit(surface).alias("surface"), *WK, F.lit(graph_type).alias("graph_type"), "chart", "label",
                        F.col("p.name").alias("labels"), F.col("p.value").alias("data"))


def _series(rows: DataFrame, surface: str, graph_type: str, label: str, chart: str | None = None, newest_first: bool = False) -> DataFrame:
    """A row for each series of ``rows``, which hold it as arrays in the order of time."""
    order = F.reverse if newest_first else F.col
    return series.drawn_series(rows).select(
        F.lit(surface).alias("surface"), *WK, F.lit(graph_type).alias("graph_type"), (F.col(chart) if chart else F.lit("")).alias("chart"),
        F.col(label).alias("label"), order("labels").alias("labels"), order("data").alias("data"))


def sales_charts(sums: DataFrame, lines: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """(surface, channel, dt_range, graph_type, chart, label, labels, data, backgroundColor, stack).

    ``sums`` are the windows' weekly sums; a product's colour and place in a stack depend on all products in ``lines``.
    ``chart`` is the one city or company that a chart draws, else empty.
    """
    month = F.date_format(F.col("start"), "MMM")
    monthly = lambda rows: rows.withColumn("start", F.make_date("year", "month", F.lit(1)))
    by_product = [
        _datasets(rollups.product_by_city(sums, settings), "web", "bar_chart top performing location", "product", "city", "city"),
        _datasets(rollups.product_by_company(sums, settings), "web", "bar_chart top performing company", "product", "company", "company"),
        _datasets(rollups.product_by_company_in_city(sums, settings), "web", "all companies wihtin one city level", "product", "company", "company", "city"),
        _series(series.weekly_product_arrays(sums), "web", "bar_com_weeks", "product", "company", newest_first=True),
        _series(series.product_month_arrays(sums), "mobile", "bar_com_weeks", "product", "company"),
    ]
    by_month = [
        _datasets(monthly(series.monthly_total(sums, settings)), "mobile", "mobile bar monthly country data", None, "start", month),
        _series(series.province_month_arrays(sums), "mobile", "mobile bar monthly province data", "province"),
        _series(series.city_month_arrays(sums), "mobile", "mobile bar monthly city data", "city"),
        _series(series.company_month_arrays(sums), "mobile", "mobile bar monthly companies data", "company"),
    ]
    styles = dimensions.product_styles(lines.select("sku", "series_num"), settings).select(
        F.concat("sku", F.lit("; Series "), "series_num").alias("label"), F.array("color").alias("backgroundColor"), "stack")
    products = reduce(DataFrame.unionByName, by_product).join(styles, "label", "left").withColumn(
        "stack", F.when(F.col("graph_type") == "bar_com_weeks", F.col("stack")))
    palette = F.array(*map(F.lit, settings.month_palette))
    months = reduce(DataFrame.unionByName, by_month).withColumns({
        "backgroundColor": F.transform("labels", lambda _, i: F.get(palette, i % len(settings.month_palette))), "stack": F.lit(None).cast("int")})
    return products.unionByName(months).select("surface", *WK, "graph_type", "chart", "label", "labels", "data", "backgroundColor", "stack")


def segment_charts(lines: DataFrame, features: DataFrame, named: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """(graph_type, filter, segment, desc0, labels, data, backgroundColor): a row for each segment and measure of a chart.

    ``filter`` is the city of the city filter's charts, which hold that city's customers one by one.
    """
    company = rfm.segment_by_company(named, features).withColumn("label", F.col("customer_name"))
    product = rfm.segment_by_product(rfm.attach_segments(lines, named)).select(
        "segment", F.concat("sku", F.lit("; Series "), "series_num").alias("label"), F.col("recency").alias("time_dark"),
        F.col("amount_million").alias("sales"), F.col("age").alias("time_light"), F.col("lines").alias("purchase"))
    charts = [("insight_location", F.lit("location"), rfm.segment_by_city(named, features).withColumn("label", F.col("city"))),
              ("Insight_Company", F.lit("Company"), company), ("insight_series", F.lit("sku_series"), product),
              ("insight_city_filter", F.col("city"), company)]
    colors = lines.sparkSession.createDataFrame(list(settings.segment_colors), "segment string, color string, light string")

    def drawn(graph_type: str, filter_: Column, rows: DataFrame) -> DataFrame:
        order = [F.col(c) if c in rows.columns else F.lit("").alias(c) for c in ("label", "customer_id", "city")]
        points = F.array_sort(F.collect_list(F.struct(*order, *(F.col(c).cast("double").alias(c) for c in SEGMENT_MEASURES.values()))))
        per = rows.groupBy(filter_.alias("filter"), "segment").agg(points.alias("p"))
        measures = F.explode(F.array(*(F.struct(F.lit(d).alias("desc0"), F.col(f"p.{c}").alias("data")) for d, c in SEGMENT_MEASURES.items())))
        return per.select(F.lit(graph_type).alias("graph_type"), "filter", "segment", F.col("p.label").alias("labels"), measures.alias("m"))

    rows = reduce(DataFrame.unionByName, (drawn(*c) for c in charts)).join(colors, "segment", "left")
    color = F.when(F.col("m.desc0") == "Time(Light)", F.col("light")).otherwise(F.col("color"))
    return rows.select("graph_type", "filter", "segment", "m.desc0", "labels", "m.data", color.alias("backgroundColor"))


def store_charts(store: SalesStore, charts: DataFrame, process_date: dt.date) -> None:
    """Stores sales or segment charts as JSON; each replaces the stored chart of its key whole."""
    if "surface" in charts.columns:
        dataset = F.struct("label", "data", "backgroundColor", "stack")
        chart = F.struct(F.col("graph_type").alias("graph_description"), F.first("labels").alias("labels"), F.array_sort(F.collect_list(dataset)).alias("datasets"))
        docs = charts.groupBy("surface", *WK, "graph_type", "chart").agg(F.to_json(chart).alias("json_file"))
        docs = docs.select("surface", "graph_type", D.category_of(F.col("channel")).alias("category"), "dt_range", F.coalesce("chart", F.lit("")).alias("part"), "json_file")
    else:
        data = F.struct("segment", "desc0", "labels", "data", "backgroundColor")
        chart = F.struct(F.col("graph_type").alias("graph_description"), F.array_sort(F.collect_set("segment")).alias("segments"), F.array_sort(F.collect_list(data)).alias("datasets"))
        docs = charts.groupBy("graph_type", "filter").agg(F.to_json(chart).alias("json_file")).select(
            F.lit("web").alias("surface"), "graph_type", F.lit("rfm").alias("category"), F.lit("NA").alias("dt_range"), F.coalesce("filter", F.lit("")).alias("part"), "json_file")
        mobile = docs.where(F.col("graph_type") == "Insight_Company").withColumns({"surface": F.lit("mobile"), "graph_type": F.lit("insight_mobile_companies")})
        docs = docs.unionByName(mobile)
    store.publish_documents(docs.withColumns({"to_date": F.lit(""), "from_date": F.lit(""), "process_date": F.lit(process_date)}))
