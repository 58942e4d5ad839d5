"""Chart rollups over chart lines: totals, shares, mixes and product matrices.

Input is the output of ``windows.chart_lines`` (one row per line and window,
with display columns). Every group-by is keyed by (channel, dt_range) plus
its own keys and aggregates partially before the shuffle, so hot customers
only add map-side work. Totals of a whole window (few rows, one per window)
are broadcast back; finer totals use a window over the aggregated rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from niaga.config import DEFAULT, Settings
from niaga.functions import measures as M
from niaga.operators.binning import with_quartile_bin
from niaga.session import reliable_checkpoint

WK = ["channel", "dt_range"]
FIRST_ORDER = ["invoice_date", "system_date", "source_file", "source_row"]


def _first_order():
    return F.struct(*[F.col(c) for c in FIRST_ORDER])


def _sums(settings: Settings):
    return [M.sum_units("sku", "qty_packs", settings).alias("_units"),
            M.sum_amount("amount").alias("_amount")]


def _rounded(df: DataFrame, settings: Settings) -> DataFrame:
    """Turn exact sums into decimal qty (cartons) and amount (millions), 2 places."""
    return df.withColumns({
        "_qty": M.cartons_2("_units", settings),
        "_amt": M.millions_2("_amount"),
    })


def totals_by(lines: DataFrame, keys: dict[str, str], settings: Settings = DEFAULT) -> DataFrame:
    """Rounded qty_mc and amount_million by (channel, dt_range) + keys.

    ``keys`` maps output names to line columns."""
    g = lines.groupBy(*WK, *[F.col(src).alias(out) for out, src in keys.items()]).agg(*_sums(settings))
    return _rounded(g, settings).select(
        *WK, *keys.keys(), M.dbl("_qty").alias("qty_mc"), M.dbl("_amt").alias("amount_million"))


def sales_by_location(lines: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Direct channel only: rounded sums per (province, city)."""
    t = totals_by(lines.where(F.col("channel") == "direct"),
                  {"province": "out_province", "city": "out_city"}, settings)
    return t.drop("channel")


def sales_by_company(lines: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    return totals_by(lines, {"company": "company"}, settings)


def sales_by_product(lines: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    return totals_by(lines, {"product": "product"}, settings)


def province_share(lines: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Province sums and each province's percentage of the window's total of
    rounded province revenues."""
    g = _rounded(lines.groupBy(*WK, F.col("out_province").alias("province")).agg(*_sums(settings)), settings)
    # One row per province and window: the window total is a window sum over these few rows.
    g = g.withColumn("_total", F.sum("_amt").over(Window.partitionBy(*WK)))
    return (g
            .select(*WK, "province", M.dbl("_qty").alias("qty_mc"), M.dbl("_amt").alias("amount_million"),
                    M.percent_2("_amt", "_total").alias("percentage"),
                    M.dbl("_total").alias("total_revenue")))


#: Sums over a window get ten more digits than they need, which division would take from the decimals.
TOTAL = "decimal(28,2)"


def city_share(lines: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """City sums, share of the (rounded exact) province revenue, coordinates of
    the city's first located line, and the quartile size class among all cities."""
    located = F.col("latitude").isNotNull()
    g = lines.groupBy(*WK, F.col("out_province").alias("province"), F.col("out_city").alias("city")).agg(
        *_sums(settings),
        F.min_by(F.struct("latitude", "longitude"), F.when(located, _first_order())).alias("_pos"),
    )
    g = _rounded(g, settings)
    prov = Window.partitionBy(*WK, "province")
    g = g.withColumn("_prov_total", M.millions_2(F.sum("_amount").over(prov).cast(TOTAL)))
    g = with_quartile_bin(g.withColumn("amount_million", M.dbl("_amt")), "amount_million", WK, "size_category")
    return g.select(
        *WK, "province", "city", M.dbl("_qty").alias("qty_mc"), "amount_million",
        M.dbl("_prov_total").alias("province_total_amount_million"),
        M.percent_2("_amt", "_prov_total").alias("city_percentage"),
        F.col("_pos.latitude").alias("latitude"), F.col("_pos.longitude").alias("longitude"),
        "size_category",
    )


def company_share(lines: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Company sums within its city, share of the city's rounded revenue,
    coordinates of its first line there (even if null), quartile size class."""
    g = lines.groupBy(*WK, F.col("out_province").alias("province"), F.col("out_city").alias("city"),
                      "company").agg(
        *_sums(settings),
        F.min_by(F.struct("latitude", "longitude"), _first_order()).alias("_pos"),
    )
    g = _rounded(g, settings)
    city = Window.partitionBy(*WK, "province", "city")
    g = g.withColumn("_city_amt", M.millions_2(F.sum("_amount").over(city).cast(TOTAL)))
    g = with_quartile_bin(g.withColumn("amount_million", M.dbl("_amt")), "amount_million", WK, "size_category", ranged=True)
    return g.select(
        *WK, "province", "city", "company", M.dbl("_qty").alias("qty_mc"), "amount_million",
        M.percent_2("_amt", "_city_amt").alias("company_percentage"),
        F.col("_pos.latitude").alias("latitude"), F.col("_pos.longitude").alias("longitude"),
        "size_category",
    )


def product_mix(lines: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Leaves per (province, city, company, SKU, series); SKU and company totals
    sum the rounded leaves; both percentages are of the company total."""
    comp = [*WK, "province", "city", "company"]
    g = lines.groupBy(*WK, F.col("out_province").alias("province"), F.col("out_city").alias("city"),
                      "company", F.col("out_sku").alias("sku"), "series_num").agg(*_sums(settings))
    g = _rounded(g, settings)
    g = g.withColumns({
        "_sku_total": M.round_2(F.sum("_amt").over(Window.partitionBy(*comp, "sku"))),
        "_comp_total": M.round_2(F.sum("_amt").over(Window.partitionBy(*comp))),
    })
    return g.select(
        *comp, "sku", F.concat(F.lit("series "), F.col("series_num")).alias("series_label"),
        M.dbl("_qty").alias("qty_mc"), M.dbl("_amt").alias("series_total_amount_million"),
        M.dbl("_sku_total").alias("sku_total_amount_million"), M.dbl("_comp_total").alias("comp_total_value"),
        M.percent_2("_sku_total", "_comp_total").alias("sku_percentage"),
        M.percent_2("_amt", "_comp_total").alias("series_percentage"),
    )


def is_main_product(settings: Settings = DEFAULT) -> Column:
    """Whether the product's text holds a main SKU name."""
    return reduce(lambda a, b: a | b, (F.col("product").contains(name) for name in settings.main_skus))


def _matrix(lines: DataFrame, axis: str, out: str, settings: Settings, by: list[str] | None = None) -> DataFrame:
    """Zero-filled product x axis revenue grid per window (and per ``by``).

    Each axis value has one row with its revenue by product, stored so that the lines are
    read and added up once. The window's products, no more than the catalogue has, are
    broadcast to these rows, so the grid is made where they are."""
    by = by or []
    sums = lines.groupBy(*WK, *by, "product", F.col(axis).alias(out)).agg(M.sum_amount("amount").alias("_amount"))
    cells = F.collect_list(F.when(is_main_product(settings), F.struct("product", "_amount")))
    values = reliable_checkpoint(sums.groupBy(*WK, *by, out).agg(F.map_from_entries(cells).alias("_cells")))
    products = values.select(*WK, F.explode(F.map_keys("_cells")).alias("product")).groupBy(*WK).agg(F.collect_set("product").alias("_products"))
    return (values.join(F.broadcast(products), WK)
            .select(*WK, *by, out, "_cells", F.explode("_products").alias("product"))
            .withColumn("_amount", F.try_element_at("_cells", F.col("product")))
            .select(*WK, *by, "product", out,
                    M.dbl(F.coalesce(M.millions_2("_amount"), F.lit(0).cast("decimal(24,2)")))
                    .alias("amount_million")))


def product_by_city(lines: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    return _matrix(lines, "out_city", "city", settings)


def product_by_company(lines: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    return _matrix(lines, "company", "company", settings)


def product_by_company_in_city(lines: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    df = _matrix(lines.withColumn("city", F.col("out_city")), "company", "company", settings, by=["city"])
    return df.select(*WK, "city", "product", "company", "amount_million")


def province_palette(lines: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Province colours by name order per window, city colours by name order
    within each province; the palette wraps around."""
    pal = F.array(*[F.lit(c) for c in settings.region_palette])
    n = len(settings.region_palette)
    pc = lines.select(*WK, F.col("out_province").alias("province"), F.col("out_city").alias("city")).distinct()
    provs = pc.select(*WK, "province").distinct().withColumn(
        "_i", F.row_number().over(Window.partitionBy(*WK).orderBy(F.col("province").asc_nulls_first())))
    cities = pc.withColumn(
        "_j", F.row_number().over(Window.partitionBy(*WK, "province").orderBy(F.col("city").asc_nulls_first())))
    return (cities.join(provs, [*WK, "province"])
            .select(*WK, "province", "city",
                    F.element_at(pal, F.pmod(F.col("_i") - 1, F.lit(n)) + 1).alias("province_color"),
                    F.element_at(pal, F.pmod(F.col("_j") - 1, F.lit(n)) + 1).alias("city_color")))
