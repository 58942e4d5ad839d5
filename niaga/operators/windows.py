"""Chart windows and chart lines.

Every chart reads the sales lines of a channel's preset windows: 6, 3 and 1
"months" back from the channel's newest invoice date, with no upper bound.
The anchors are a tiny aggregate (one row for each channel) computed once, so the window starts become
literal predicates that Parquet pushes into the scan and, on a store
partitioned by invoice month, prune whole partitions. A line then carries
one row per window it belongs to (at most three), expanded inside the scan
stage before any partial aggregation.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from niaga.config import DEFAULT, Settings
from niaga.functions import text
from niaga.operators.common import join_null_safe
from niaga.session import fresh_folder


@dataclass(frozen=True)
class ChartWindow:
    channel: str
    dt_range: str
    anchor: dt.date
    start: dt.date


def is_excluded(settings: Settings = DEFAULT) -> Column:
    """Whether a line is of an in-house account, by exact, case-sensitive name; null names are of none."""
    return F.coalesce(F.col("customer_name").isin(list(settings.excluded_accounts)), F.lit(False))


def exclude_accounts(lines: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Drop the in-house account's lines."""
    return lines.where(~is_excluded(settings))


def channel_anchors(lines: DataFrame) -> dict[str, dt.date]:
    """Newest invoice date per channel (before any account is excluded)."""
    rows = lines.where(F.col("channel").isNotNull()).groupBy("channel").agg(F.max("invoice_date").alias("anchor")).collect()
    return {r["channel"]: r["anchor"] for r in rows if r["anchor"] is not None}


def preset_windows(lines: DataFrame | None, settings: Settings = DEFAULT,
                   channels: list[str] | None = None, anchors: dict | None = None) -> list[ChartWindow]:
    """The preset windows of each channel; ``anchors`` (newest date per channel)
    may be given when the store already knows them."""
    if anchors is None:
        anchors = channel_anchors(lines)
    out = []
    for ch in sorted(anchors):
        if channels is not None and ch not in channels:
            continue
        for w in settings.windows:
            out.append(ChartWindow(ch, w.name, anchors[ch], anchors[ch] - dt.timedelta(days=w.days)))
    return out


def windows_frame(spark, windows: list[ChartWindow]) -> DataFrame:
    return spark.createDataFrame(
        [(w.channel, w.dt_range, w.anchor, w.start) for w in windows],
        "channel string, dt_range string, anchor date, start_date date",
    )


def _membership(windows: list[ChartWindow]) -> tuple[Column, Column]:
    """(scan predicate, array of the window names each line belongs to)."""
    ch, d = F.col("channel"), F.col("invoice_date")
    widest: dict[str, dt.date] = {}
    for w in windows:
        widest[w.channel] = min(widest.get(w.channel, w.start), w.start)
    pred = reduce(lambda a, b: a | b,
                  [(ch == F.lit(c)) & (d >= F.lit(s)) for c, s in sorted(widest.items())],
                  F.lit(False))
    names = F.array(*[F.when((ch == F.lit(w.channel)) & (d >= F.lit(w.start)), F.lit(w.dt_range))
                      for w in windows])
    return pred, F.filter(names, lambda x: x.isNotNull())


def in_windows(lines: DataFrame, windows: list[ChartWindow]) -> DataFrame:
    """Lines of the given windows, one row per (line, window), with dt_range."""
    if not windows:
        return lines.where(F.lit(False)).withColumn("dt_range", F.lit(None).cast("string"))
    pred, names = _membership(windows)
    return lines.where(pred).withColumn("dt_range", F.explode(names))


def _with_clean_names(lines: DataFrame) -> DataFrame:
    return lines.withColumns({
        "out_city": text.display_city("city"),
        "out_province": text.display_province("province"),
        "out_sku": text.display_sku("sku"),
    })


def _with_company_and_product(lines: DataFrame) -> DataFrame:
    return lines.withColumns({
        "company": text.web_company("channel", "customer_name"),
        "product": text.product_label(F.col("out_sku"), F.col("series_num")),
    })


def with_display_columns(lines: DataFrame) -> DataFrame:
    """Display values every web chart groups by (see ``clean_dimensions``)."""
    return _with_company_and_product(_with_clean_names(lines))


def with_display_columns_of(sums: DataFrame, lines: DataFrame) -> DataFrame:
    """``with_display_columns`` for sums of ``lines``, cleaning each name of a place and SKU once, not once a row.

    The clean names are stored, so that Spark knows their size and joins them without moving the sums if they are few."""
    names = ["city", "province", "sku"]
    clean = _with_clean_names(lines.select(*names).distinct())
    path = fresh_folder(lines.sparkSession, "clean-names")
    clean.write.parquet(path)
    return _with_company_and_product(join_null_safe(sums, lines.sparkSession.read.schema(clean.schema).parquet(path), names, "left"))


def window_lines(lines: DataFrame, settings: Settings = DEFAULT,
                 windows: list[ChartWindow] | None = None,
                 channels: list[str] | None = None, once: bool = False) -> DataFrame:
    """Each channel's preset-window lines after the account exclusion; repeated rows count.

    With ``once`` a line has one row for all its windows, with their names in ``dt_ranges``."""
    if windows is None:
        windows = preset_windows(lines, settings, channels)
    lines = exclude_accounts(lines, settings)
    if once and windows:
        pred, names = _membership(windows)
        return lines.where(pred).withColumn("dt_ranges", names)
    return in_windows(lines, windows)


def chart_lines(lines: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """The lines of ``window_lines`` with display columns."""
    return with_display_columns(window_lines(lines, settings))


def weekly_sums(lines: DataFrame) -> DataFrame:
    """Window lines summed by week and month, with display columns; any chart gives the same from them.

    One row per channel, window, customer, place, product, week and month; of lines that have all their windows
    in one row, those of a week that a window cuts make two. It has the sums of packs and
    amounts, and the date, load date, file and row of its first line, by which charts find the first
    line of a place. Texts are cleaned after summing.
    """
    first = ["invoice_date", "system_date", "source_file", "source_row"]
    once = "dt_ranges" in lines.columns
    week = F.trunc("invoice_date", "week")
    # The first line makes Spark sort the lines by these keys. A number ahead of the texts decides nearly every comparison.
    sums = lines.groupBy(F.xxhash64("customer_name", "sku", "series_num", week).alias("key"),
                         "channel", "dt_ranges" if once else "dt_range", "customer_name", "city", "province", "latitude", "longitude",
                         "sku", "series_num", week.alias("week"), F.trunc("invoice_date", "month").alias("month")).agg(
        F.sum("qty_packs").alias("qty_packs"), F.sum("amount").alias("amount"), F.min(F.struct(*first)).alias("first"))
    shown = with_display_columns_of(sums.select("*", "first.*").drop("key", "first", "week", "month"), lines)
    return shown.withColumn("dt_range", F.explode("dt_ranges")).drop("dt_ranges") if once else shown


def range_lines(lines: DataFrame, from_date: dt.date | str, to_date: dt.date | str,
                settings: Settings = DEFAULT, channels: list[str] | None = None,
                dt_range: str = "custom_date") -> DataFrame:
    """Custom-range chart lines (both ends included), without display columns."""
    df = exclude_accounts(filter_date_range(lines, from_date, to_date), settings)
    if channels is not None:
        df = df.where(F.col("channel").isin(channels))
    return df.withColumn("dt_range", F.lit(dt_range))


def _as_date(d: dt.date | str) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(d)


def filter_date_range(lines: DataFrame, from_date: dt.date | str, to_date: dt.date | str) -> DataFrame:
    """Lines with from_date <= invoice_date <= to_date; an inverted range is empty."""
    return lines.where(F.col("invoice_date").between(F.lit(_as_date(from_date)), F.lit(_as_date(to_date))))


def trailing_windows(lines: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Per (channel, dt_range): anchor, start_date and the count of window lines
    after the account exclusion."""
    spark = lines.sparkSession
    windows = preset_windows(lines, settings)
    counts = in_windows(exclude_accounts(lines, settings), windows).groupBy("channel", "dt_range").count()
    return (windows_frame(spark, windows)
            .join(counts, ["channel", "dt_range"], "left")
            .select("channel", "dt_range", "anchor", "start_date",
                    F.coalesce("count", F.lit(0)).cast("bigint").alias("lines")))


