"""Questions to the sales history that have no reference SQL, and small cases of those that have. All rows are made up."""

import datetime as dt

from pyspark.sql import functions as F

from niaga import schemas
from niaga.operators import binning, customers, insights, rfm, windows
from niaga.sources.tables import Tables, conform

MONDAY = dt.date(2021, 3, 1)


def weekly_lines(spark, packs):
    rows = [("chain", "BOOSTER A", "1", "DC X-(X1)", "BALI", MONDAY + dt.timedelta(7 * w + 6), str(p)) for w, p in enumerate(packs)]
    lines = spark.createDataFrame(rows, "channel string, sku string, series_num string, customer_name string, province string, invoice_date date, qty_packs string")
    return conform(lines, schemas.SALES)


def test_forecast_of_steady_and_of_stopped_sales(spark):
    rows = insights.forecast_product_sales(weekly_lines(spark, [720] * 10), weeks=2, past=10).orderBy("week_start").collect()
    assert [(r.week_start, r.qty_mc, r.error) for r in rows] == [(MONDAY + dt.timedelta(70), 1.0, 0.0), (MONDAY + dt.timedelta(77), 1.0, 0.0)]
    assert insights.forecast_product_sales(weekly_lines(spark, [7200] + [-720] * 9), weeks=1, past=9).first().qty_mc == 0.0


def test_forecast_is_better_than_the_mean_of_all_weeks(spark, data_root):
    """The last eight weeks of the table are held out."""
    lines = Tables(spark, f"{data_root}/sf0.01").invoice_lines.where("channel = 'direct'")
    last = lines.agg(F.max(F.date_sub(F.trunc(F.date_add("invoice_date", 1), "week"), 1))).first()[0]
    cut = last - dt.timedelta(56)
    known = insights.forecast_product_sales(lines.where(F.col("invoice_date") <= F.lit(cut)))
    plain = insights.forecast_product_sales(lines.where(F.col("invoice_date") <= F.lit(cut)), smoothing=0.001)
    keys = ["channel", "province", "product", "week_start"]
    real = (windows.with_display_columns(windows.exclude_accounts(lines)).withColumnsRenamed({"province": "raw", "out_province": "province"})
            .groupBy("channel", "province", "product", F.trunc("invoice_date", "week").alias("week_start")).agg(F.sum("qty_mc").alias("real")))
    missed = lambda f: f.join(real, keys, "left").agg(F.avg(F.abs(F.col("qty_mc") - F.coalesce("real", F.lit(0))))).first()[0]
    assert missed(known) < missed(plain)


def test_ranged_quartiles_equal_percentiles(spark):
    df = spark.range(3000).select((F.col("id") % 3).alias("g"), F.when(F.col("id") % 7 > 0, F.pmod(F.xxhash64("id"), F.lit(97)) / 8).alias("v"), F.lit(1).alias("one"))
    for by in ([], ["g"]):
        got, want = binning.ranged_quartile_edges(df, "v", by), binning.quartile_edges(df, "v", by)
        assert sorted(got.collect()) == sorted(want.collect())
    assert binning.ranged_quartile_edges(df, "one", []).first().edges == [1.0, 1.0, 1.0]
    assert binning.ranged_quartile_edges(df.where("v < 0"), "v", []).count() == 0


def test_scores_of_many_customers_equal_those_of_few(spark, data_root, monkeypatch):
    features = rfm.rfm_features(Tables(spark, f"{data_root}/sf0.01").invoice_lines).cache()
    few = rfm.rfm_scores(features)
    monkeypatch.setattr(rfm, "VALUES_IN_A_TASK", 10)
    assert few.exceptAll(rfm.rfm_scores(features)).count() == 0


def test_later_loads_leave_earlier_segments_alone(spark, data_root):
    lines = Tables(spark, f"{data_root}/sf0.001").invoice_lines
    before = dt.date(2021, 6, 30)
    whole = rfm.segment_transitions(lines).where(F.col("refresh_date") <= before)
    part = rfm.segment_transitions(lines.where(F.col("system_date") <= before))
    assert part.count() == whole.count() > 0 and part.exceptAll(whole).count() == 0


def test_a_returning_customer_starts_a_new_row(spark):
    day = lambda d: dt.date(2021, d, 1)
    rows = [("a", "A", day(m)) for m in (1, 2, 4, 5)] + [("b", "B", day(m)) for m in (1, 3)] + [("b", "C", day(4)), ("b", "D", day(4))] + [("c", "C", day(5))]
    snapshots = conform(spark.createDataFrame(rows, "customer_id string, customer_name string, updated_date date").withColumn("indo_type", F.lit("INDO")), schemas.CUSTOMERS)
    found = {(r.customer_id, r.customer_name, r.valid_from.month, r.valid_to and r.valid_to.month) for r in customers.customer_history(snapshots).collect()}
    assert found == {("a", "A", 1, 3), ("a", "A", 4, None), ("b", "B", 1, 2), ("b", "B", 3, 4), ("b", "C", 4, 5), ("c", "C", 5, None)}
