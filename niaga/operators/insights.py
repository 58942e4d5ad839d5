"""Questions about the sales history: what changed in a year, who fell silent, and how new products take off.

All sums are exact, and all jobs group the lines before anything else, so a customer with a large share
of the lines adds only to the first, partial sums.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from niaga.config import DEFAULT, Settings
from niaga.functions import measures as M
from niaga.functions import text
from niaga.operators import windows

RUPIAH = "decimal(28,2)"


def with_names(lines: DataFrame) -> DataFrame:
    """The company and product that charts show for a line."""
    return lines.withColumns({"company": text.web_company("channel", "customer_name"),
                              "product": text.product_label(text.display_sku("sku"), F.col("series_num"))})


def revenue_change(lines: DataFrame, settings: Settings = DEFAULT, days: int = 365) -> DataFrame:
    """Each company's revenue in a preset window and ``days`` earlier, and what its change is made of.

    ``taken_up`` is the revenue now of products that the company bought only now, ``dropped`` that of before of products it
    bought only then, and ``same_products`` the difference in all others. Returns count, and repeated lines too.
    """
    wins = windows.preset_windows(lines, settings)
    if not wins:
        return lines.sparkSession.createDataFrame([], "channel string, dt_range string, company string, " + ", ".join(
            f"{c} {RUPIAH}" for c in ("amount_before", "amount_now", "taken_up", "dropped", "same_products")))
    day, back = F.col("invoice_date"), dt.timedelta(days=days)
    spans = [(w, now, *((w.start, w.anchor) if now else (w.start - back, w.anchor - back))) for w in wins for now in (True, False)]
    inside = lambda w, first, last: (F.col("channel") == w.channel) & day.between(F.lit(first), F.lit(last))
    periods = F.array(*(F.when(inside(w, first, last), F.struct(F.lit(w.dt_range).alias("dt_range"), F.lit(now).alias("now"))) for w, now, first, last in spans))
    # The scan's filter is one range of dates for each channel.
    widest = {w.channel: (min(f for v, _, f, _ in spans if v.channel == w.channel), w.anchor) for w in wins}
    read = reduce(Column.__or__, ((F.col("channel") == c) & day.between(F.lit(f), F.lit(l)) for c, (f, l) in widest.items()))
    dated = windows.exclude_accounts(lines, settings).where(read).withColumn("period", F.explode(F.array_compact(periods)))
    sums = dated.groupBy("channel", "period.dt_range", "customer_name", "sku", "series_num").agg(
        *(F.sum(F.when(own, F.coalesce("amount", F.lit(0)))).alias(name)
          for own, name in ((~F.col("period.now"), "before"), (F.col("period.now"), "now"))))
    # A sum is null where there was no line.
    product = with_names(sums).groupBy("channel", "dt_range", "company", "product").agg(F.sum("before").alias("before"), F.sum("now").alias("now"))
    only_now, only_before = F.col("before").isNull(), F.col("now").isNull()
    total = lambda value: F.coalesce(F.sum(value), F.lit(0)).cast(RUPIAH)
    return product.groupBy("channel", "dt_range", "company").agg(
        total(F.col("before")).alias("amount_before"), total(F.col("now")).alias("amount_now"), total(F.when(only_now, F.col("now"))).alias("taken_up"),
        total(F.when(only_before, F.col("before"))).alias("dropped"), total(F.col("now") - F.col("before")).alias("same_products"))


def overdue_customers(lines: DataFrame) -> DataFrame:
    """Each direct customer's days with orders, the gaps between them, and whether its silence is longer than any gap.

    A customer is an id; an order day has a line with packs, so returns are none. Repeated lines change nothing.
    A customer with a single order day has no gap and is never overdue.
    """
    direct = lines.where(F.col("channel") == "direct")
    newest = direct.agg(F.max("invoice_date")).scalar()
    orders = direct.withColumn("customer_id", text.unicode_trim("customer_id")).where((F.col("qty_packs") > 0) & (F.col("customer_id") != "") & F.col("invoice_date").isNotNull())
    days = orders.groupBy("customer_id", "invoice_date").agg(F.min("customer_name").alias("name"))
    gap = F.datediff("invoice_date", F.lag("invoice_date").over(Window.partitionBy("customer_id").orderBy("invoice_date")))
    found = days.withColumn("gap", gap).groupBy("customer_id").agg(
        F.max_by("name", "invoice_date").alias("customer_name"), F.count(F.lit(1)).alias("order_days"), F.max("invoice_date").alias("last_order"),
        F.avg("gap").alias("mean_gap"), F.max("gap").alias("longest_gap"))
    silent = F.datediff(newest, "last_order")
    return found.select("customer_id", "customer_name", "order_days", "last_order", "mean_gap", "longest_gap", silent.alias("days_silent"),
                        F.coalesce(silent > F.col("longest_gap"), F.lit(False)).alias("overdue"))


def series_launches(lines: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Customers won and revenue earned by each product, for every week since it was first sold in its channel.

    Weeks are spans of seven days from the product's first invoice date to the channel's newest. Customers are ids on
    the direct channel and names on the chain.
    """
    product = ["channel", "product"]
    shown = with_names(windows.exclude_accounts(lines, settings)).where(F.col("invoice_date").isNotNull())
    who = text.unicode_trim(F.when(F.col("channel") == "direct", F.col("customer_id")).otherwise(F.col("customer_name")))
    daily = shown.groupBy(*product, "invoice_date", F.when(who != "", who).alias("who")).agg(M.sum_amount("amount").alias("amount"))
    launches = daily.groupBy(*product).agg(F.min("invoice_date").alias("launch_date"))
    newest = daily.groupBy("channel").agg(F.max("invoice_date").alias("newest"))
    week = lambda day: F.floor(F.datediff(day, "launch_date") / 7).cast("int")
    first = daily.where("who is not null").groupBy(*product, "who").agg(F.min("invoice_date").alias("invoice_date"))
    won = first.groupBy(*product, "invoice_date").agg(F.count(F.lit(1)).alias("won"))
    earned = daily.groupBy(*product, "invoice_date").agg(F.sum("amount").alias("amount"))
    # From here on there is a row for each product and day, then week.
    weekly = (earned.join(won, [*product, "invoice_date"], "left").join(launches, product).groupBy(*product, week("invoice_date").alias("week"))
              .agg(F.sum("won").alias("won"), F.sum("amount").alias("amount")))
    spine = launches.join(newest, "channel").withColumn("week", F.explode(F.sequence(F.lit(0), week("newest")))).drop("newest")
    so_far = Window.partitionBy(*product).orderBy("week")
    exact = lambda value: M.dbl(F.coalesce(M.millions_2(value.cast(RUPIAH)), F.lit(0).cast("decimal(24,2)")))
    return spine.join(weekly, [*product, "week"], "left").select(
        *product, "week", "launch_date", F.coalesce("won", F.lit(0)).alias("new_customers"),
        F.coalesce(F.sum("won").over(so_far), F.lit(0)).alias("customers"), exact(F.col("amount")).alias("amount_million"),
        exact(F.sum("amount").over(so_far)).alias("amount_million_so_far"))


def forecast_product_sales(lines: DataFrame, weeks: int = 8, past: int = 52, smoothing: float = 0.2, settings: Settings = DEFAULT) -> DataFrame:
    """(channel, province, product, week_start, qty_mc, error): expected cartons of each coming week.

    The level of a series is the exponentially smoothed mean of its last ``past`` weeks, in which a week counts
    ``1 - smoothing`` times as much as the next; weeks without sales count as zero. All coming
    weeks get that level, but never less than zero. ``error`` is the mean absolute difference between each past week and the
    level of the weeks before it.
    The newest week counts only if the channel's last invoice date is its Sunday.
    """
    series = ["channel", "province", "product"]
    shown = windows.with_display_columns(windows.exclude_accounts(lines, settings)).where(F.col("invoice_date").isNotNull())
    week = F.trunc("invoice_date", "week")
    sums = shown.groupBy("channel", F.col("out_province").alias("province"), "product", week.alias("week_start"), "sku").agg(F.sum("qty_packs").alias("packs"))
    sums = sums.groupBy(*series, "week_start").agg((M.sum_units("sku", "packs", settings) / settings.carton_divisor).cast("double").alias("qty"))
    newest = shown.groupBy("channel").agg(F.max("invoice_date").alias("day")).select(
        "channel", F.date_sub(F.trunc(F.date_add("day", 1), "week"), 7).alias("last_week"))
    ago = F.floor(F.datediff("last_week", "week_start") / 7).cast("int")
    aged = sums.join(newest, "channel").withColumn("ago", ago).where(F.col("ago") >= 0)
    # Every series becomes one row with its last weeks in order, oldest first.
    rows = aged.where(F.col("ago") < past).groupBy(*series, "last_week").agg(F.map_from_entries(F.collect_list(F.struct("ago", "qty"))).alias("by_age"))
    values = F.transform(F.sequence(F.lit(past - 1), F.lit(0), F.lit(-1)), lambda a: F.coalesce(F.element_at("by_age", a), F.lit(0.0)))
    start = F.struct(F.lit(0.0).alias("level"), F.lit(0.0).alias("weight"), F.lit(0.0).alias("missed"))

    def step(s: Column, x: Column) -> Column:
        keep = F.lit(1 - smoothing)
        level = F.when(s["weight"] > 0, s["level"] / s["weight"]).otherwise(x)
        return F.struct((s["level"] * keep + x * smoothing).alias("level"), (s["weight"] * keep + smoothing).alias("weight"), (s["missed"] + F.abs(x - level)).alias("missed"))

    fitted = rows.select(*series, "last_week", F.aggregate(values, start, step, lambda s: F.struct((s["level"] / s["weight"]).alias("level"), (s["missed"] / past).alias("error"))).alias("fit"))
    coming = fitted.withColumn("ahead", F.explode(F.sequence(F.lit(1), F.lit(weeks))))
    return coming.select(*series, F.date_add("last_week", F.col("ahead") * 7).alias("week_start"),
                         F.greatest(F.round("fit.level", 3), F.lit(0.0)).alias("qty_mc"), F.round("fit.error", 3).alias("error"))
