"""Display rules, windows, calendar labels, styles and document assembly on small inputs."""

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from niaga import schemas
from niaga.functions import calendar as C
from niaga.functions import text
from niaga.operators import documents, rfm, rollups, series, windows
from niaga.plans import dashboards
from niaga.sources.tables import Tables


def line(channel="direct", sku="BOOSTER A", series="1", cid="1", name="Toko A", day=dt.date(2020, 7, 1),
         packs="720", amount="1000000", city="KAB.BOGOR, JAWA BARAT", province="JAWA BARAT", lat=None, lon=None,
         loaded=dt.date(2020, 7, 6), row=1):
    p, a = Decimal(packs), Decimal(amount)
    return (channel, sku, series, cid, name, day, float(p) / 720, p, a, float(a) / 1e6, city, province, None, None,
            lat, lon, day.year, day.month, day.isocalendar()[1], loaded, "f.xlsx", row)


def sales(spark, rows):
    return spark.createDataFrame(rows, schemas.SALES)


def test_display_values(spark):
    df = spark.createDataFrame([("KAB.BOGOR, JAWA BARAT", None, "direct", "Toko Satu (Pusat)"),
                                ("CITY NA", "NaN", "chain", "DC BANDUNG-(G027) "),
                                (" kota  bAru\t", "jawa tengah", "direct", "Töko Tiga")],
                               "city string, province string, channel string, name string")
    got = df.select(text.display_city("city"), text.display_province("province"),
                    text.web_company("channel", "name")).collect()
    assert [tuple(r) for r in got] == [("Kab.Bogor", "Unknown", "Toko Satu"), ("City Na", "Unknown", "DC BANDUNG"),
                                       ("Kota  Baru", "Jawa Tengah", "Töko Tiga")]
    again = df.select(text.display_city(text.display_city("city"))).collect()
    assert [r[0] for r in again] == ["Kab.Bogor", "City Na", "Kota  Baru"]


def test_title_case_of_plain_and_other_letters(spark):
    """Each run of letters is cased on its own, whatever stands before it."""
    texts = ["KAB.BOGOR", "o'neil-2b (pUSAT)", "a\tbC d", "", " x", "é.ÀB c", "a\0b\0 c", "straße.ß", None]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string").select(text.title_case("t")).collect()]
    assert got == ["Kab.Bogor", "O'Neil-2B (Pusat)", "A\tBc D", "", " X", "É.Àb C", "A\0B\0 C", "Straße.Ss", None]


def test_window_starts(spark):
    df = sales(spark, [line(day=dt.date(2020, 7, 1)), line(day=dt.date(2019, 12, 31), row=2),
                       line(day=dt.date(2019, 12, 30), row=3)])
    got = {r.dt_range: (r.start_date, r.lines) for r in windows.trailing_windows(df).collect()}
    assert got == {"6_month": (dt.date(2019, 12, 31), 2), "3_month": (dt.date(2020, 3, 31), 1),
                   "1_month": (dt.date(2020, 5, 31), 1)}


def test_excluded_account_is_exact(spark):
    df = sales(spark, [line(name="Kedaimas Prima Niaga, PT"), line(name="Kedaimas Prima Niaga, PT ", row=2)])
    assert [r.customer_name for r in windows.exclude_accounts(df).collect()] == ["Kedaimas Prima Niaga, PT "]


def test_week_labels_cross_the_year(spark):
    df = spark.createDataFrame([(dt.date(2019, 12, 30),), (dt.date(2020, 1, 2),)], "invoice_date date")
    got = {r[0] for r in df.select(C.week_label("invoice_date")).collect()}
    assert got == {"2019-12-30 to 2020-01-05 week 1"}
    wom = [r[0] for r in spark.createDataFrame([(dt.date(2020, 1, 5),), (dt.date(2020, 1, 6),)], "invoice_date date")
           .select(C.week_of_month("invoice_date")).collect()]
    assert wom == [1, 2]


def test_shares_round_half_even_and_sum_to_100(spark):
    rows = [line(name=f"Toko {i}", cid=str(i), province=p, amount=a, row=i)
            for i, (p, a) in enumerate([("A", "1005000"), ("B", "1015000"), ("C", "2985000")])]
    lines = windows.chart_lines(sales(spark, rows))
    got = {r.province: (r.amount_million, r.percentage) for r in rollups.province_share(lines).collect()
           if r.dt_range == "6_month"}
    assert got["A"][0] == 1.0 and got["B"][0] == 1.02 and got["C"][0] == 2.98
    assert abs(sum(v[1] for v in got.values()) - 100) < 0.05


def test_weekly_series_keeps_last_partial_week(spark):
    rows = [line(day=dt.date(2020, 1, 6)), line(day=dt.date(2020, 1, 14), row=2)]
    lines = windows.chart_lines(sales(spark, rows))
    weeks = sorted({r.week_start for r in series.weekly_product_sales(lines).collect() if r.dt_range == "6_month"})
    assert weeks == [dt.date(2020, 1, 6), dt.date(2020, 1, 13)]


def test_a_series_stays_one_row(spark, capsys):
    """A chart's series is built as arrays, not from a row for each week that is gathered again."""
    lines = windows.chart_lines(sales(spark, [line(day=dt.date(2020, 1, 6)), line(day=dt.date(2020, 1, 22), row=2)])).localCheckpoint()
    drawn = series.drawn_series(series.weekly_product_arrays(lines).where("dt_range = '6_month'"))
    assert [(len(r.labels), r.data) for r in drawn.collect()] == [(3, [1.0, 0.0, 1.0])]
    drawn.explain()
    assert "Generate" not in capsys.readouterr().out


def test_a_product_grid_is_made_where_the_companies_are(spark, capsys):
    """Joined by window alone, all companies of a window would come to one task."""
    lines = windows.chart_lines(sales(spark, [line(name="A"), line(name="B", series="2", row=2)]))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        grid = rollups.product_by_company(lines).where("dt_range = '6_month'")
        grid.explain()
        assert sorted((r.company, r["product"], r.amount_million) for r in grid.collect()) == [
            ("A", "Booster A; Series 1", 1.0), ("A", "Booster A; Series 2", 0.0), ("B", "Booster A; Series 1", 0.0), ("B", "Booster A; Series 2", 1.0)]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_documents_split_into_parts_keep_every_record(spark):
    rows = spark.createDataFrame([("direct", "6_month", f"P{i}", float(i)) for i in range(7)],
                                 "channel string, dt_range string, province string, amount_million double")
    docs = documents.records_to_json(rows, ["channel", "dt_range"], ["province", "amount_million"], ["province"],
                                     "all provinces within city", part=["province"]).collect()
    assert len(docs) == 7
    names = sorted(p["province"] for d in docs for p in json.loads(d.json_file)["output"])
    assert names == [f"P{i}" for i in range(7)]
    assert all(json.loads(d.json_file)["graph_description"] == "all provinces within city" for d in docs)


def test_request_checks(spark):
    reqs = spark.createDataFrame([
        (1, dt.datetime(2021, 1, 1), "web", "NON_INDO", "6_month", "", ""),
        (2, dt.datetime(2021, 1, 1), "tv", "indo", "6_month", "", ""),
        (3, dt.datetime(2021, 1, 1), "web", "indo", "", "2021-01-01", ""),
        (4, dt.datetime(2021, 1, 1), "web", "indo", "", "2021-02-30", "2021-03-01"),
        (5, dt.datetime(2021, 1, 1), "web", "indo", "", "2021-03-02", "2021-03-01"),
        (6, dt.datetime(2021, 1, 1), "mobile", "rfm", "whatever", "x", ""),
        (7, dt.datetime(2021, 1, 1), "web", "indo", "2_month", "", ""),
    ], schemas.REQUESTS)
    got = {r.request_id: r.reason for r in documents.reject_bad_requests(reqs).collect()}
    assert got == {2: "unknown surface", 3: "half range", 4: "bad date", 5: "reversed range", 7: "unknown range"}


def test_small_totals_round_like_their_parts(spark):
    lines = windows.chart_lines(sales(spark, [line(amount="5000.49")]))
    assert {r.province_total_amount_million for r in rollups.city_share(lines).collect()} == {0.01}
    assert {r.company_percentage for r in rollups.company_share(lines).collect()} == {100.0}


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_charts_are_the_same_from_weekly_sums(spark, data_root, dataset):
    lines = Tables(spark, f"{data_root}/{dataset}").invoice_lines
    one_by_one, summed = windows.chart_lines(lines), windows.weekly_sums(windows.window_lines(lines)).cache()
    charts = [rollups.sales_by_location, rollups.province_share, rollups.city_share, rollups.company_share,
              rollups.product_mix, rollups.product_by_company_in_city, rollups.province_palette,
              series.weekly_product_sales, series.monthly_total, series.monthly_by_city, series.monthly_by_company,
              series.monthly_product_sales]
    for chart in charts:
        assert sorted(map(str, chart(one_by_one).collect())) == sorted(map(str, chart(summed).collect())), chart.__name__
    summed.unpersist()


def test_weekly_sums_of_lines_with_all_their_windows(spark, data_root):
    """Each line summed once for all its windows gives the same charts, and a name is cleaned once for all its rows."""
    lines = Tables(spark, f"{data_root}/sf0.001").invoice_lines
    one_by_one, summed = windows.chart_lines(lines), windows.weekly_sums(windows.window_lines(lines, once=True)).cache()
    assert "dt_ranges" not in summed.columns and "initcap" not in summed._jdf.queryExecution().toString().lower()
    for chart in (rollups.sales_by_location, rollups.city_share, rollups.company_share, series.weekly_product_sales, series.monthly_by_company):
        assert sorted(map(str, chart(one_by_one).collect())) == sorted(map(str, chart(summed).collect())), chart.__name__
    summed.unpersist()


def test_documents_hold_what_clients_draw(spark, data_root):
    """Every document parses; labels, datasets and colours fit each other; parts add up to the flat charts."""
    lines = windows.chart_lines(Tables(spark, f"{data_root}/sf0.001").invoice_lines).cache()
    web, mobile = dashboards.web_documents(lines).collect(), dashboards.mobile_documents(lines).collect()
    charts = 0
    for doc in web + mobile:
        body = json.loads(doc.json_file)
        assert body["graph_description"] == doc.graph_type
        if doc.graph_type == "all companies wihtin one city level":
            body, = (v for k, v in body.items() if k != "graph_description")
        for chart in [body] + body.get("data", []) + body.get("dataForProducts", []):
            if isinstance(chart, dict) and "datasets" in chart:
                charts += 1
                assert chart["labels"] and all(len(d["data"]) == len(chart["labels"]) for d in chart["datasets"])
    assert charts > 0

    def drawn(name):
        found = {}
        for doc in web:
            if doc.graph_type == name:
                body = json.loads(doc.json_file)
                found.update({(doc.channel, doc.dt_range, d["label"], at): v for d in body["datasets"]
                              for at, v in zip(body["labels"], d["data"])})
        return found

    for name, flat, axis in (("bar_chart top performing location", rollups.product_by_city(lines), "city"),
                             ("bar_chart top performing company", rollups.product_by_company(lines), "company")):
        assert drawn(name) == {(r.channel, r.dt_range, r["product"], r[axis]): r.amount_million for r in flat.collect()}
    lines.unpersist()


def test_city_filter_lists_each_customer(spark, data_root):
    lines = Tables(spark, f"{data_root}/sf0.001").invoice_lines
    feats, named = dashboards.segments(lines)
    docs = dashboards.rfm_documents(lines, feats, named, dt.date(2022, 1, 10)).where("graph_type = 'insight_city_filter'").collect()
    listed = [(o["Filter"], d["cluster"], d["datasets"][3]["label"][0], d["datasets"][3]["data"][0])
              for doc in docs for o in json.loads(doc.json_file)["output"] for d in o["data"]]
    want = [(r.city, r.segment, r.customer_name, r.sales) for r in rfm.segment_by_company(named, feats).collect()]
    assert sorted(map(str, listed)) == sorted(map(str, want)) and listed
