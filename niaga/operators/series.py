"""Gap-free weekly and monthly series for charts.

A series is built in two aggregations: sums per (window, entity, period),
then one row per (window, entity) holding a small period -> value map (at
most one entry per period of the window). The window's period list is a
broadcast of one row per chart window; exploding it against the map gives
the zero-filled rows without a join of all entities to all periods.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from niaga.config import DEFAULT, Settings
from niaga.functions import calendar as C
from niaga.functions import measures as M
from niaga.functions import text
from niaga.operators.rollups import FIRST_ORDER, WK

def _zero2():
    return F.lit(0).cast("decimal(24,2)")


def week_periods(per: DataFrame) -> DataFrame:
    """Per window, every Monday from its first week with lines to its last (``_p`` holds weeks)."""
    b = per.groupBy(*WK).agg(F.min("_p").alias("_lo"), F.max("_p").alias("_hi"))
    return b.select(*WK, F.sequence("_lo", "_hi", F.expr("INTERVAL 7 DAYS")).alias("_periods"))


def all_month_periods(per: DataFrame) -> DataFrame:
    """Per window, every calendar month from its first month with lines to its last."""
    b = per.groupBy(*WK).agg(F.min("_p").alias("_lo"), F.max("_p").alias("_hi"))
    return b.select(*WK, F.sequence("_lo", "_hi", F.expr("INTERVAL 1 MONTH")).alias("_periods"))


def seen_month_periods(per: DataFrame) -> DataFrame:
    """Per window, the months that have lines, ascending."""
    return per.groupBy(*WK).agg(F.array_sort(F.collect_set("_p")).alias("_periods"))


def period_arrays(lines: DataFrame, keys: dict[str, Column], period: Column, periods, value: Column, zero: Column,
                  first_attr: dict[str, Column] | None = None, label: Callable[[Column], Column] | None = None) -> DataFrame:
    """One row per (window, keys) with the window's ``_periods``, their ``labels`` if asked for, and for each
    the aggregated ``value`` or ``zero`` in ``_values``; ``first_attr`` adds attributes of the
    entity's first line in the window, by (invoice_date, system_date,
    source_file, source_row). ``periods`` builds each window's period list
    from the aggregated rows, so the lines are read once."""
    first_attr = first_attr or {}
    order = [F.col(c) for c in FIRST_ORDER]
    aggs = [value.alias("_v")]
    if first_attr:
        aggs.append(F.min(F.struct(*order, *[v.alias(k) for k, v in first_attr.items()])).alias("_first"))
    per = lines.groupBy(*WK, *[v.alias(k) for k, v in keys.items()], period.alias("_p")).agg(*aggs)
    ent_aggs = [F.map_from_entries(F.collect_list(F.struct("_p", "_v"))).alias("_m")]
    if first_attr:
        ent_aggs.append(F.min("_first").alias("_first"))
    ent = per.groupBy(*WK, *keys.keys()).agg(*ent_aggs)
    listed = periods(per)
    if label:
        listed = listed.withColumn("labels", F.transform("_periods", label))
    return ent.join(F.broadcast(listed), WK).select(
        *WK, *keys.keys(), *[F.col(f"_first.{k}").alias(k) for k in first_attr], *listed.columns[len(WK):],
        F.transform("_periods", lambda p: F.coalesce(F.try_element_at("_m", p), zero)).alias("_values"))


def by_period(arrays: DataFrame) -> DataFrame:
    """The rows of ``period_arrays`` with one row per period: ``_p`` and its value ``_v``."""
    kept = [c for c in arrays.columns if c not in ("_periods", "_values", "labels")]
    return arrays.select(*kept, F.explode(F.arrays_zip("_periods", "_values")).alias("_at")).select(
        *kept, F.col("_at._periods").alias("_p"), F.col("_at._values").alias("_v"))


def dense_series(lines: DataFrame, keys: dict[str, Column], period: Column, periods,
                 value: Column, zero: Column, first_attr: dict[str, Column] | None = None) -> DataFrame:
    """One row per (window, keys, period in the window's list), see ``period_arrays``."""
    return by_period(period_arrays(lines, keys, period, periods, value, zero, first_attr))


def _amount_value() -> Column:
    return M.sum_amount("amount")


def _million(amount: Column | str) -> Column:
    return M.dbl(F.coalesce(M.millions_2(amount), _zero2()))


def drawn_series(arrays: DataFrame) -> DataFrame:
    """The rows of ``period_arrays`` as charts draw them: ``labels``, and ``data`` in millions."""
    return arrays.withColumn("data", F.transform("_values", _million)).drop("_periods", "_values")


def weekly_product_arrays(lines: DataFrame) -> DataFrame:
    """Per (window, company, product bought), the zero-filled weekly revenue as arrays."""
    return period_arrays(lines, {"company": F.col("company"), "product": F.col("product")},
                         C.week_start("invoice_date"), week_periods, _amount_value(), F.lit(None), label=C.week_label)


def weekly_product_sales(lines: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Per (window, company, product bought), the zero-filled weekly revenue."""
    return by_period(weekly_product_arrays(lines)).select(
        *WK, "company", "product", F.col("_p").alias("week_start"), C.week_label("_p").alias("week_label"),
        _million("_v").alias("amount_million"))


def calendar_spine(lines: DataFrame) -> DataFrame:
    """Per (window, company), every week of the window with its line count."""
    df = dense_series(lines, {"company": F.col("company")}, C.week_start("invoice_date"),
                      week_periods, F.count(F.lit(1)), F.lit(0).cast("bigint"))
    return df.select(*WK, "company", F.col("_p").alias("week_start"), F.col("_v").cast("bigint").alias("lines"))


def monthly_total(lines: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Revenue per month with lines, with month labels and wrapping colours."""
    pal = F.array(*[F.lit(c) for c in settings.month_palette])
    n = len(settings.month_palette)
    g = lines.groupBy(*WK, F.year("invoice_date").alias("year"), F.month("invoice_date").alias("month")).agg(
        M.sum_amount("amount").alias("_amount"))
    i = F.row_number().over(Window.partitionBy(*WK).orderBy("year", "month"))
    return g.select(*WK, "year", "month", C.month_label_of("month").alias("month_label"),
                    M.dbl(M.millions_2("_amount")).alias("amount_million"),
                    F.element_at(pal, F.pmod(i - 1, F.lit(n)) + 1).alias("color"))


def with_mobile_company(lines: DataFrame) -> DataFrame:
    return lines.withColumn("mobile_company", text.mobile_company("channel", "customer_name"))


def _month_name(month: Column) -> Column:
    return F.date_format(month, "MMM")


def _monthly_arrays(lines: DataFrame, keys: dict[str, Column], first_attr: dict[str, Column] | None, periods,
                    label: Callable[[Column], Column] = _month_name) -> DataFrame:
    return period_arrays(lines, keys, C.month_start("invoice_date"), periods, _amount_value(), F.lit(None), first_attr, label)


def province_month_arrays(lines: DataFrame) -> DataFrame:
    return _monthly_arrays(lines, {"province": F.col("out_province")}, None, seen_month_periods)


def city_month_arrays(lines: DataFrame) -> DataFrame:
    return _monthly_arrays(lines, {"city": F.col("out_city")}, {"province": F.col("out_province")}, seen_month_periods)


def company_month_arrays(lines: DataFrame) -> DataFrame:
    return _monthly_arrays(with_mobile_company(lines), {"company": F.col("mobile_company")}, {"city": F.col("out_city")}, seen_month_periods)


def product_month_arrays(lines: DataFrame, label: Callable[[Column], Column] = _month_name) -> DataFrame:
    return _monthly_arrays(with_mobile_company(lines), {"company": F.col("mobile_company"), "product": F.col("product")}, None,
                           all_month_periods, label)


def _by_month(arrays: DataFrame) -> DataFrame:
    return by_period(arrays).withColumns({"year": F.year("_p"), "month": F.month("_p"), "amount_million": _million("_v")})


def monthly_by_province(lines: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    return _by_month(province_month_arrays(lines)).select(*WK, "province", "year", "month", "amount_million")


def monthly_by_city(lines: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    return _by_month(city_month_arrays(lines)).select(*WK, "city", "province", "year", "month", "amount_million")


def monthly_by_company(lines: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    return _by_month(company_month_arrays(lines)).select(*WK, "company", "city", "year", "month", "amount_million")


def monthly_product_sales(lines: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Per (window, mobile company, product bought), every calendar month of
    the window, zero-filled."""
    return _by_month(product_month_arrays(lines)).select(*WK, "company", "product", F.col("_p").alias("month_start"), "amount_million")


def densify_months(lines: DataFrame) -> DataFrame:
    """Line counts per (window, province, month seen in the window)."""
    df = dense_series(lines, {"province": F.col("out_province")}, C.month_start("invoice_date"),
                      seen_month_periods, F.count(F.lit(1)), F.lit(0).cast("bigint"))
    return df.select(*WK, "province", F.year("_p").alias("year"), F.month("_p").alias("month"),
                     F.col("_v").cast("bigint").alias("lines"))


def month_week_drilldown(chain_lines: DataFrame) -> DataFrame:
    """Raw rupiah per (DC, year, month, product, week of month) with sales."""
    d = F.col("invoice_date")
    return (chain_lines
            .groupBy("customer_name", F.year(d).alias("year"), F.month(d).alias("month"),
                     text.product_label(text.display_sku("sku"), F.col("series_num")).alias("product"),
                     C.week_of_month(d).alias("week_of_month"))
            .agg(F.sum("amount").cast("decimal(28,2)").alias("amount")))


def period_labels(dates: DataFrame) -> DataFrame:
    d = F.col("invoice_date")
    return dates.select(d).distinct().select(
        d, C.week_start(d).alias("week_start"), C.week_label(d).alias("week_label"),
        C.month_label(d).alias("month_label"))


def week_of_month(dates: DataFrame) -> DataFrame:
    d = F.col("invoice_date")
    return dates.select(d).distinct().select(
        d, C.week_of_month(d).alias("week_of_month"), C.week_first_in_month(d).alias("week_first"),
        C.week_last_in_month(d).alias("week_last"))


def calendar_columns(dates: DataFrame) -> DataFrame:
    d = F.col("invoice_date")
    return dates.select(d).distinct().select(
        d, F.year(d).alias("year"), F.month(d).alias("month"), C.iso_year(d).alias("iso_year"),
        C.iso_week(d).alias("iso_week"), C.week_start(d).alias("week_start"))
