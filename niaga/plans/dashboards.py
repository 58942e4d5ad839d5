"""Dashboard documents: web (11 direct, 10 chain), mobile (5 per channel) and
RFM segment documents, built from flat chart tables and nested last.

Sales of all windows are summed by week once and stored, and every chart reads
these sums, so the sales table is scanned once per dashboard run.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from niaga.config import DEFAULT, Settings
from niaga.operators import clustering, dimensions, rfm, rollups, series, windows
from niaga.operators import documents as D
from niaga.operators.rollups import WK
from niaga.session import fresh_folder, reliable_checkpoint
from niaga.sources.store import SalesStore

def _doc(rows, description, record, sort, extra=None, filter_links=None, part=None):
    """One document per chart window."""
    return D.records_to_json(rows, WK, record, sort, description, extra, filter_links, part)


def _styles(lines: DataFrame, settings: Settings) -> DataFrame:
    st = dimensions.product_styles(lines.select("sku", "series_num"), settings)
    return st.select(F.concat("sku", F.lit("; Series "), "series_num").alias("product"), "color", "stack")


def _charts(rows: DataFrame, by: list[str], item: list[str], more: dict[str, Column], axis: str | None = None,
            styles: DataFrame | None = None, descending: bool = False) -> DataFrame:
    """(window, ``by``, labels, datasets): the labels of an axis, and for each item its values in their order.

    ``rows`` hold each item's ``labels`` and ``data``, or else one value of it at each value of ``axis``.
    A dataset is named after the first ``item`` column and has the ``more`` fields; these may use the
    item columns, the product's ``styles`` and the item's ``data``."""
    if axis is None:
        per = rows.withColumns({c: F.reverse(c) for c in ("labels", "data")}) if descending else rows
    elif axis in by:
        per = rows.withColumns({"labels": F.array(axis), "data": F.array("amount_million")})
    else:
        points = F.array_sort(F.collect_list(F.struct(F.col(axis).alias("label"), F.col("amount_million").alias("value"))))
        per = rows.groupBy(*WK, *by, *item).agg(points.alias("points")).select(
            *WK, *by, *item, F.col("points.label").alias("labels"), F.col("points.value").alias("data"))
    if styles is not None:
        per = per.join(styles, "product", "left")
    per = per.select(*WK, *by, "labels", F.struct(
        F.col(item[0]).alias("label"), *(v.alias(k) for k, v in more.items()), "data").alias("dataset"))
    return per.groupBy(*WK, *by).agg(F.first("labels").alias("labels"), F.array_sort(F.collect_list("dataset")).alias("datasets"))


def web_documents(lines: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """All web documents of the chart lines' windows: (channel, dt_range, part, graph_type, json_file)."""
    docs = []
    direct = lines.where(F.col("channel") == "direct")
    loc = rollups.sales_by_location(direct, settings).withColumn("channel", F.lit("direct"))
    docs.append(_doc(loc, "top_performing_location", ["province", "city", "qty_mc", "amount_million"],
                     ["province", "city"], filter_links="NA"))
    comp = rollups.sales_by_company(lines, settings)
    docs.append(_doc(comp, "top_performing_companies",
                     [F.col("company").alias("customer_name"), "qty_mc", "amount_million"], ["company"],
                     filter_links="NA", part=["company"]))
    prod = rollups.sales_by_product(lines, settings)
    docs.append(_doc(prod, "top_performing_product",
                     [F.col("product").alias("product_name"), "qty_mc", "amount_million"], ["product"],
                     filter_links="NA"))

    palette = rollups.province_palette(lines, settings)
    prov_colors = palette.select(*WK, "province", "province_color").distinct()
    prov = rollups.province_share(lines, settings).join(prov_colors, [*WK, "province"], "left")
    prov_rec = ["province", "qty_mc", "amount_million", "province_color", "percentage"]
    for ch, name in (("direct", "all provinces within city"), ("chain", "all proinces within city")):
        docs.append(_doc(prov.where(F.col("channel") == ch), name, prov_rec, ["province"],
                         extra={"total_revenue": F.first("total_revenue")}))

    city = rollups.city_share(lines, settings).join(palette, [*WK, "province", "city"], "left")
    docs.append(_doc(city, "map chart all citie at each province level",
                     ["province", "city", "qty_mc", "amount_million", "city_color", "city_percentage",
                      F.col("longitude").alias("longtitude"), "latitude", "province_total_amount_million",
                      "size_category"], ["province", "city"], filter_links="None"))

    company = rollups.company_share(lines, settings).join(palette, [*WK, "province", "city"], "left")
    lighten = F.lit(20) * (F.lit(3) - F.col("size_category"))
    comp_color = F.concat(F.lit("#"), *[F.lpad(F.lower(F.conv(F.least(
        F.conv(F.substring("city_color", 2 + 2 * i, 2), 16, 10).cast("int") + lighten, F.lit(255)).cast("string"),
        10, 16)), 2, "0") for i in range(3)])
    docs.append(_doc(company.withColumn("company_color", comp_color),
                     "map chart all companies at each city level",
                     ["province", "city", F.col("company").alias("customer_name"), "qty_mc", "amount_million",
                      "size_category", "company_percentage", "city_color", "company_color",
                      F.col("longitude").alias("longtitude"), "latitude"],
                     ["province", "city", "company"], filter_links="None", part=["province", "city", "company"]))

    styles = _styles(lines, settings)
    mix = rollups.product_mix(lines, settings)
    sku_colors = styles.select(F.split("product", "; ")[0].alias("sku"), "color").groupBy("sku").agg(
        F.min("color").alias("backgroundColor"))
    comp_keys = [*WK, "province", "city", "company"]
    sku_level = (mix.groupBy(*comp_keys, "sku", "sku_total_amount_million", "sku_percentage", "comp_total_value")
                 .agg(F.array_sort(F.collect_list(F.struct(
                     F.col("series_label").alias("series_num"), "qty_mc", "series_total_amount_million",
                     "series_percentage"))).alias("data"))
                 .join(sku_colors, "sku", "left"))
    company_mix = sku_level.groupBy(*comp_keys, "comp_total_value").agg(
        F.array_sort(F.collect_list(F.struct("sku", "sku_total_amount_million", "sku_percentage",
                                             "backgroundColor", "data"))).alias("sku_level"),
        F.map_from_entries(F.collect_list(F.struct(F.concat("sku", F.lit("_percent")), "sku_percentage")))
        .alias("sku_percent"))
    docs.append(_doc(company_mix, "doughnut graph company level",
                     [F.col("company").alias("company_name"), "comp_total_value", "province", "city",
                      "sku_percent", "sku_level"], ["province", "city", "company"], part=["province", "city", "company"]))

    color = {"backgroundColor": F.col("color")}
    by_city = _charts(rollups.product_by_city(lines, settings), [], ["product"], color, "city", styles)
    docs.append(D.charts_to_json(by_city, WK, "bar_chart top performing location"))
    by_comp = _charts(rollups.product_by_company(lines, settings), ["company"], ["product"], color, "company", styles)
    docs.append(D.charts_to_json(by_comp, WK, "bar_chart top performing company", ["company"]))
    in_city = _charts(rollups.product_by_company_in_city(lines, settings), ["city", "company"], ["product"], color,
                      "company", styles)
    docs.append(D.charts_to_json(in_city, WK, "all companies wihtin one city level", ["city", "company"], under="city"))

    weekly = _charts(series.drawn_series(series.weekly_product_arrays(lines)), ["company"], ["product"],
                     color | {"stack": F.col("stack")}, styles=styles, descending=True)
    docs.append(_company_series(weekly, "data"))
    return reduce(DataFrame.unionByName, docs)


def _company_series(charts: DataFrame, name: str) -> DataFrame:
    """The product series of each company, in a list that clients know by ``name``."""
    docs = _doc(charts, "bar_com_weeks", [F.col("company").alias("customer_name"), "labels", "datasets"], ["company"],
                part=["company"])
    return docs.withColumn("json_file", F.regexp_replace("json_file", '"output":', f'"{name}":'))


def mobile_documents(lines: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    total = series.monthly_total(lines, settings)
    months = F.array_sort(F.collect_list(F.struct("year", "month", "month_label", "amount_million", "color")))
    total = total.groupBy(*WK).agg(months.alias("m"))
    docs = [total.select(*WK, F.lit("").alias("part"), F.lit("mobile bar monthly country data").alias("graph_type"), F.to_json(F.struct(
        F.lit("mobile bar monthly country data").alias("graph_description"), F.col("m.month_label").alias("labels"),
        F.col("m.amount_million").alias("data"), F.col("m.color").alias("backgroundColor"))).alias("json_file"))]

    palette = F.array(*map(F.lit, settings.month_palette))
    colors = F.transform("data", lambda _, i: F.get(palette, i % len(settings.month_palette)))

    def monthly(rows: DataFrame, item: list[str], description: str, part: list[str]) -> DataFrame:
        # A part has one item, whose columns name it.
        rows = series.drawn_series(rows).withColumns({f"part_{c}": F.col(c) for c in part})
        by = [f"part_{c}" for c in part]
        more = {c: F.col(c) for c in item[1:]} | {"backgroundColor": colors}
        return D.charts_to_json(_charts(rows, by, item, more), WK, description, by)

    docs.append(monthly(series.province_month_arrays(lines), ["province"], "mobile bar monthly province data", []))
    docs.append(monthly(series.city_month_arrays(lines), ["city", "province"], "mobile bar monthly city data", []))
    docs.append(monthly(series.company_month_arrays(lines), ["company", "city"], "mobile bar monthly companies data",
                        ["company"]))
    products = series.drawn_series(series.product_month_arrays(lines, lambda month: F.date_format(month, "MMM yyyy")))
    products = _charts(products, ["company"], ["product"], {"backgroundColor": F.col("color"), "stack": F.col("stack")},
                       styles=_styles(lines, settings))
    docs.append(_company_series(products, "dataForProducts"))
    return reduce(DataFrame.unionByName, docs)


def stored_chart_sums(lines: DataFrame) -> DataFrame:
    """The weekly sums of window lines as a table in the shared work folder, which every chart reads."""
    path = fresh_folder(lines.sparkSession, "chart-sums")
    windows.weekly_sums(lines).write.parquet(path)
    return lines.sparkSession.read.parquet(path)


def web_dashboard(chart_lines: DataFrame, process_date: dt.date, settings: Settings = DEFAULT,
                  from_date: str = "", to_date: str = "") -> DataFrame:
    return D.as_documents(web_documents(chart_lines, settings), "web", process_date, from_date, to_date)


def mobile_dashboard(chart_lines: DataFrame, process_date: dt.date, settings: Settings = DEFAULT,
                     from_date: str = "", to_date: str = "") -> DataFrame:
    return D.as_documents(mobile_documents(chart_lines, settings), "mobile", process_date, from_date, to_date)


def segments(lines: DataFrame, settings: Settings = DEFAULT, method: str = "ward") -> tuple[DataFrame, DataFrame]:
    """(features, named segments) of the direct customers with the chosen clustering."""
    feats = reliable_checkpoint(rfm.rfm_features(lines))
    scores = rfm.rfm_scores(feats)
    scaled = rfm.scale_features(feats)
    if method == "ward":
        clusters = clustering.cluster_ward(scaled)
    elif method == "kmeans":
        clusters = clustering.cluster_kmeans(scaled).select(*rfm.KEYS, "cluster")
    elif method == "gmm":
        clusters = clustering.cluster_gmm(feats).select(*rfm.KEYS, "cluster")
    else:
        raise ValueError(f"unknown clustering method {method!r}")
    return feats, reliable_checkpoint(rfm.name_segments(scores.join(clusters, rfm.KEYS), settings))


def rfm_documents(lines: DataFrame, feats: DataFrame, named: DataFrame, process_date: dt.date,
                  settings: Settings = DEFAULT) -> DataFrame:
    colors = lines.sparkSession.createDataFrame(list(settings.segment_colors), "segment string, color string, light string")
    colors = F.broadcast(colors)

    def bars(df, group, measures, description, surface="web", part=None, by_city=False):
        d = df.join(colors, "segment", "left").withColumns({"channel": F.lit("rfm"), "dt_range": F.lit("NA")})
        # A city's chart has the customers on its axis, the others have only their measures.
        name, value = (F.array("customer_name"), F.array) if by_city else (None, F.col)
        ds = F.array(*[F.struct(F.lit(label).alias("desc0"), (F.lit(label) if name is None else name).alias("label"),
                                value(col).alias("data"),
                                (F.col("light") if label == "Time(Light)" else F.col("color")).alias("backgroundColor"))
                       for label, col in measures]).alias("datasets")
        cluster = F.col("segment").alias("cluster")
        if by_city:
            record = [F.col("city").alias("Filter"), F.array(F.struct(cluster, ds)).alias("data")]
        else:
            record = [cluster, *group, ds]
        out = D.records_to_json(d, WK, record, ["segment", *group], description, {"Filter": F.first(F.lit("NA"))}, None, part)
        return out.select(F.lit(surface).alias("surface"), "graph_type", F.lit("rfm").alias("category"),
                          F.lit("NA").alias("dt_range"), F.lit("").alias("to_date"), F.lit("").alias("from_date"),
                          F.lit(process_date).alias("process_date"), "part", "json_file")

    four = [("Time(Light)", "time_light"), ("Time(Dark)", "time_dark"), ("Purchase", "purchase"), ("Sales", "sales")]
    by_city = rfm.segment_by_city(named, feats)
    by_comp = rfm.segment_by_company(named, feats)
    by_prod = rfm.segment_by_product(rfm.attach_segments(lines, named))
    company = ["customer_name", "customer_id", "city"]
    docs = [
        bars(by_city, ["city"], four, "insight_location"),
        bars(by_comp, company, four, "Insight_Company", part=company),
        bars(by_prod, ["series_num", "sku"], [("Time(Light)", "age"), ("Time(Dark)", "recency"),
                                              ("Purchase", "lines"), ("Sales", "amount_million")], "insight_series"),
        bars(by_comp, company, four, "insight_city_filter", part=["city", "customer_name", "customer_id"], by_city=True),
        bars(by_comp, company, four, "insight_mobile_companies", "mobile", part=company),
    ]
    return reduce(DataFrame.unionByName, docs)


def rfm_dashboard(lines: DataFrame, process_date: dt.date, settings: Settings = DEFAULT,
                  method: str = "ward") -> DataFrame:
    feats, named = segments(lines, settings, method)
    return rfm_documents(lines, feats, named, process_date, settings)


def custom_range_documents(store: SalesStore, lines: DataFrame, surface: str, category: str, from_date: str,
                           to_date: str, process_date: dt.date, settings: Settings = DEFAULT) -> DataFrame:
    """Stored documents of a custom range if it was built before; otherwise builds
    them (dt_range 'custom_date'), stores them, and lists them.

    Returns (surface, category, from_date, to_date, graph_type, cached)."""
    cat = category.lower()
    if surface not in D.SURFACES:
        raise ValueError(f"unknown surface {surface!r}")
    channel = {"non_indo": "direct", "indo": "chain"}.get(cat)
    if channel is None:
        raise ValueError(f"unknown category {category!r}")

    def graphs() -> DataFrame:
        return D.stored_range(store.documents(), surface, cat, from_date, to_date).select("graph_type").distinct()

    cached = not graphs().isEmpty()
    if not cached:
        sums = stored_chart_sums(windows.range_lines(lines, from_date, to_date, settings, channels=[channel]))
        build = web_dashboard if surface == "web" else mobile_dashboard
        store.publish_documents(build(sums, process_date, settings, from_date, to_date))
    return graphs().select(F.lit(surface).alias("surface"), F.lit(cat).alias("category"),
                           F.lit(from_date).alias("from_date"), F.lit(to_date).alias("to_date"), "graph_type",
                           F.lit(cached).alias("cached"))
