"""Recency, frequency and monetary (RFM) features, scores and segment tables.

The input is the whole direct-channel history. Per-customer features are one
group-by with partial aggregation (a shop holding a large share of lines
only adds map-side work). Global statistics (newest date, quartile edges,
min and max) are one-row aggregates used as scalar subqueries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from niaga.config import DEFAULT, Settings
from niaga.functions import measures as M
from niaga.functions import text
from niaga.operators.binning import QUARTILES, equal_width_bin, quartile_bin, ranged_quartile_edges, with_quartile_bin
from niaga.session import reliable_checkpoint

KEYS = ["customer_name", "customer_id", "city"]
FEATURES = ["Frequency", "Monetary", "Avg_order_gap", "Recency"]


def direct_history(lines: DataFrame) -> DataFrame:
    """Direct lines with segmentation keys: name cut at '(' and trimmed, id and city trimmed."""
    return lines.where(F.col("channel") == "direct").select(
        text.rfm_name("customer_name").alias("customer_name"),
        text.unicode_trim("customer_id").alias("customer_id"),
        text.unicode_trim("city").alias("city"),
        "invoice_date", "sku", "series_num", "qty_packs", "amount",
    )


def newest_date(history: DataFrame):
    """Greatest invoice date of the direct history, as a scalar subquery column."""
    return history.agg(F.max("invoice_date")).scalar()


def rfm_features(lines: DataFrame) -> DataFrame:
    """Per (name, id, city) with no null key: Recency, Frequency, Monetary, Avg_order_gap.

    Avg_order_gap is the mean line age in days (newest - mean epoch day), so the
    aggregate needs no per-line reference to the newest date."""
    hist = direct_history(lines)
    newest = F.unix_date(newest_date(hist))
    keyed = hist.where(F.col("customer_name").isNotNull() & F.col("customer_id").isNotNull()
                       & F.col("city").isNotNull())
    g = keyed.groupBy(*KEYS).agg(
        F.max(F.unix_date("invoice_date")).alias("_last"),
        F.count("qty_packs").alias("Frequency"),
        M.sum_amount("amount").alias("_amount"),
        F.sum(F.unix_date("invoice_date").cast("bigint")).alias("_days"),
        F.count(F.lit(1)).alias("_n"),
    )
    return g.select(
        *KEYS,
        (newest - F.col("_last")).cast("int").alias("Recency"),
        F.col("Frequency").cast("bigint").alias("Frequency"),
        M.dbl(F.coalesce(F.col("_amount"), F.lit(0).cast("decimal(28,2)")) / M.million()).alias("Monetary"),
        M.whole_half_even(F.col("_n") * newest - F.col("_days"), F.col("_n")).cast("int").alias("Avg_order_gap"),
    )


#: Exact quartiles of more customers than this are found range by range, as a task could not hold all values.
VALUES_IN_A_TASK = 2_000_000


def rfm_stats(features: DataFrame, approx_accuracy: int | None = None):
    """Quartile edges of Recency and Monetary and the range of Frequency over all
    customers: one aggregate row, read to the driver as nine numbers."""
    if approx_accuracy is None and features.count() > VALUES_IN_A_TASK:
        edges = {k: ranged_quartile_edges(features, c, []).first() for k, c in (("r", "Recency"), ("m", "Monetary"))}
        lo, hi = features.agg(F.min("Frequency"), F.max("Frequency")).first()
        return {k: row and row["edges"] for k, row in edges.items()} | {"f_lo": lo, "f_hi": hi}
    if approx_accuracy is None:
        r_edges, m_edges = F.percentile("Recency", QUARTILES), F.percentile("Monetary", QUARTILES)
    else:
        r_edges = F.percentile_approx(F.col("Recency").cast("double"), QUARTILES, approx_accuracy)
        m_edges = F.percentile_approx("Monetary", QUARTILES, approx_accuracy)
    return features.agg(r_edges.alias("r"), m_edges.alias("m"),
                        F.min("Frequency").alias("f_lo"), F.max("Frequency").alias("f_hi")).first()


def _lit_array(values) -> Column:
    return F.array(*[F.lit(None if v is None else float(v)).cast("double") for v in (values or [None] * 3)])


def rfm_scores(features: DataFrame, approx_accuracy: int | None = None) -> DataFrame:
    """R (recent is 4) and M quartile scores, F equal-width score, and their mean.

    With ``approx_accuracy`` the quartile edges come from ``percentile_approx``
    (rank error at most 1/accuracy of the customer count); F stays exact. Pass
    materialised features (see ``session.reliable_checkpoint``): the statistics
    and the scores each read them once."""
    st = rfm_stats(features, approx_accuracy)
    f_lo = F.lit(None if st["f_lo"] is None else float(st["f_lo"])).cast("double")
    f_hi = F.lit(None if st["f_hi"] is None else float(st["f_hi"])).cast("double")
    r = (F.lit(4) - quartile_bin("Recency", _lit_array(st["r"]))).cast("int")
    m = (quartile_bin("Monetary", _lit_array(st["m"])) + 1).cast("int")
    f = equal_width_bin("Frequency", f_lo, f_hi)
    out = features.withColumns({"R_score": r, "F_score": f, "M_score": m})
    return out.withColumn("RFM_score", (F.col("R_score") + F.col("F_score") + F.col("M_score")) / F.lit(3.0))


def scale_features(features: DataFrame, cols: list[str] = FEATURES) -> DataFrame:
    """Min-max scale each column to [0, 1]; a constant column scales to 0."""
    st = features.agg(*[x for c in cols for x in (F.min(c).alias(f"{c}_lo"), F.max(c).alias(f"{c}_hi"))]).first()
    scaled = {}
    for c in cols:
        lo, hi = st[f"{c}_lo"], st[f"{c}_hi"]
        if lo is None or hi is None or lo == hi:
            scaled[c] = F.lit(0.0)
        else:
            scaled[c] = (F.col(c).cast("double") - F.lit(float(lo))) / F.lit(float(hi) - float(lo))
    return features.select(*KEYS, *[v.alias(k) for k, v in scaled.items()])


def name_segments(clustered: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Name clusters by mean RFM_score, highest first (ties by label)."""
    names = F.array(*[F.lit(n) for n in settings.segment_names])
    means = clustered.groupBy("cluster").agg(F.avg("RFM_score").alias("_mean"))
    ranked = means.select(
        "cluster", F.row_number().over(Window.orderBy(F.desc("_mean"), F.asc("cluster"))).alias("_rank"))
    ranked = ranked.where(F.col("_rank") <= len(settings.segment_names)).select(
        "cluster", F.element_at(names, F.col("_rank")).alias("segment"))
    return clustered.join(F.broadcast(ranked), "cluster", "left")


def attach_segments(lines: DataFrame, segments: DataFrame) -> DataFrame:
    """Each direct line with its customer's segment and Recency (joined on all
    three keys, so lines are never multiplied) and its age in days."""
    hist = direct_history(lines)
    newest = newest_date(hist)
    seg = segments.select(*KEYS, "segment")
    if "Recency" in segments.columns:
        seg = segments.select(*KEYS, "segment", "Recency")
    else:
        seg = seg.join(rfm_features(lines).select(*KEYS, "Recency"), KEYS)
    out = hist.join(seg, KEYS, "left")
    return out.select(
        *KEYS, "invoice_date", "sku", "series_num", M.amount_million("amount").alias("amount_million"),
        "segment", "Recency", F.datediff(newest, F.col("invoice_date")).cast("int").alias("line_age"),
        "qty_packs", "amount")


def _segments_with_features(segments: DataFrame, features: DataFrame) -> DataFrame:
    seg = segments.select(*KEYS, "segment")
    return seg.join(features, KEYS)


def _monetary_exact(c="Monetary"):
    return F.col(c).cast("decimal(24,8)")


def segment_by_city(segments: DataFrame, features: DataFrame) -> DataFrame:
    df = _segments_with_features(segments, features)
    g = df.groupBy("segment", "city").agg(
        F.sum("Avg_order_gap").alias("_gap"), F.sum("Recency").alias("_rec"),
        F.sum("Frequency").alias("_freq"), F.count(F.lit(1)).alias("_n"),
        F.sum(_monetary_exact()).alias("_sales"))
    return g.select(
        "segment", "city",
        M.dbl(M.whole_half_even("_gap", "_n")).alias("time_light"),
        M.dbl(M.whole_half_even("_rec", "_n")).alias("time_dark"),
        M.dbl(M.whole_half_even("_freq", "_n")).alias("purchase"),
        M.dbl(M.round_2("_sales")).alias("sales"))


def segment_by_company(segments: DataFrame, features: DataFrame) -> DataFrame:
    df = _segments_with_features(segments, features)
    return df.select(
        "segment", *KEYS, F.col("Recency").cast("int").alias("time_dark"),
        M.dbl(M.round_2(_monetary_exact())).alias("sales"),
        F.col("Avg_order_gap").cast("int").alias("time_light"),
        F.col("Frequency").cast("bigint").alias("purchase"))


def segment_by_product(attached: DataFrame) -> DataFrame:
    g = attached.where(F.col("segment").isNotNull()).groupBy("segment", "series_num", "sku").agg(
        F.sum("Recency").alias("_rec"), F.count("Recency").alias("_nr"),
        F.sum("line_age").alias("_age"), F.count("line_age").alias("_na"),
        F.count("qty_packs").alias("lines"), M.sum_amount("amount").alias("_amount"))
    return g.select(
        "segment", "series_num", "sku",
        M.dbl(M.whole_half_even("_rec", "_nr")).alias("recency"),
        M.dbl(M.whole_half_even("_age", "_na")).alias("age"),
        F.col("lines").cast("bigint").alias("lines"),
        M.dbl(M.millions_2("_amount")).alias("amount_million"))


def segment_city_drilldown(segments: DataFrame, features: DataFrame) -> DataFrame:
    df = _segments_with_features(segments, features)
    g = df.groupBy("city", "segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.array_sort(F.collect_set("customer_name")).alias("names"),
        F.sum(_monetary_exact()).alias("_sales"))
    return g.select("city", "segment", F.col("customers").cast("bigint").alias("customers"), "names",
                    M.dbl(M.round_2("_sales")).alias("sales"))


# ---- segments over time -------------------------------------------------------------

def monthly_states(lines: DataFrame) -> DataFrame:
    """The features of each direct customer as a refresh at each month's end knew them: (refresh_date, keys, features).

    Refreshes are the last days of the months in which direct lines were loaded. A customer's lines are
    summed per month of loading, and the sums are added up over the months; a month without
    new lines repeats the state before. So the history is read once, however many refreshes there are.
    """
    loaded = lines.where((F.col("channel") == "direct") & F.col("system_date").isNotNull())
    hist = loaded.select(text.rfm_name("customer_name").alias("customer_name"), text.unicode_trim("customer_id").alias("customer_id"),
                         text.unicode_trim("city").alias("city"), F.unix_date("invoice_date").alias("_day"), "qty_packs", "amount",
                         F.last_day("system_date").alias("refresh_date"))
    # One row for each month.
    months = hist.groupBy("refresh_date").agg(F.max("_day").alias("_day")).select(
        "refresh_date", F.max("_day").over(Window.orderBy("refresh_date")).alias("_newest"))
    changes = hist.dropna(subset=KEYS).groupBy(*KEYS, "refresh_date").agg(
        F.max("_day").alias("_last"), F.count("qty_packs").alias("Frequency"), M.sum_amount("amount").alias("_amount"))
    own = Window.partitionBy(*KEYS).orderBy("refresh_date")
    states = changes.select(*KEYS, F.max("_last").over(own).alias("_last"), F.sum("Frequency").over(own).alias("Frequency"),
                            F.coalesce(F.sum("_amount").over(own), F.lit(0)).cast("decimal(28,2)").alias("_amount"),
                            F.col("refresh_date").alias("_from"), F.lead("refresh_date").over(own).alias("_next"))
    # A state lasts up to the month before the next change, or to the newest month; months without loads are no refreshes.
    month = lambda c: F.trunc(c, "month")
    states = states.withColumn("_until", F.coalesce(F.add_months(month("_next"), -1), month(months.agg(F.max("refresh_date")).scalar())))
    lasting = F.explode(F.sequence(month("_from"), F.col("_until"), F.expr("interval 1 month")))
    return states.withColumn("refresh_date", lasting).withColumn("refresh_date", F.last_day("refresh_date")).join(months, "refresh_date").select(
        "refresh_date", *KEYS, (F.col("_newest") - F.col("_last")).cast("int").alias("Recency"), "Frequency",
        M.dbl(F.col("_amount") / M.million()).alias("Monetary"))


def segment_transitions(lines: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Each customer's segment at each monthly refresh, the one before, and the move between them.

    Customers are grouped by their recency score, and the groups are named by their mean score, as in
    ``name_segments``. Every refresh has its own scores and ranking, from the lines it knew.
    """
    month = ["refresh_date"]
    states = reliable_checkpoint(monthly_states(lines))
    frequency = states.groupBy(*month).agg(F.min("Frequency").alias("_lo"), F.max("Frequency").alias("_hi"))
    scored = with_quartile_bin(with_quartile_bin(states, "Recency", month, "_r", ranged=True), "Monetary", month, "_m", ranged=True)
    scored = scored.join(frequency, month).select(
        *month, *KEYS, (4 - F.col("_r")).alias("R"), (4 - F.col("_r") + F.col("_m") + 1 + equal_width_bin("Frequency", "_lo", "_hi")).alias("total"))
    # At most four groups for each refresh.
    groups = scored.groupBy(*month, "R").agg((F.sum("total") / F.count(F.lit(1))).alias("mean"))
    rank = F.row_number().over(Window.partitionBy(*month).orderBy(F.desc("mean"), "R"))
    own = Window.partitionBy(*KEYS).orderBy("refresh_date")
    ranked = scored.join(groups.select(*month, "R", rank.alias("rank")), [*month, "R"]).withColumn("before", F.lag("rank").over(own))
    name = lambda c: F.get(F.array(*map(F.lit, settings.segment_names)), F.col(c) - 1)
    move = (F.when(F.col("before").isNull(), "new").when(F.col("rank") < F.col("before"), "improved")
            .when(F.col("rank") > F.col("before"), "lapsed").otherwise("unchanged"))
    return ranked.select(*month, *KEYS, name("rank").alias("segment"), name("before").alias("previous_segment"), move.alias("move"))
