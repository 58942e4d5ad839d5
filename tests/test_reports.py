"""Hand-worked report grids: reshaping, units, validation and enrichment."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from niaga import schemas
from niaga.operators import customers, quality, reports

D = Decimal


def cells_df(spark, file_name, sheet, grid):
    rows = []
    for r, line in enumerate(grid):
        for c, v in enumerate(line):
            if v is not None:
                rows.append((file_name, sheet, r, c, v))
    return spark.createDataFrame(rows, schemas.CELLS)


def inbox_df(spark, names):
    return spark.createDataFrame(
        [(i, n, "inbox", dt.datetime(2020, 1, 1 + i), 100) for i, n in enumerate(names)], schemas.INBOX)


# A direct report as typed into a spreadsheet (invented shops and numbers).
DIRECT = [
    ["Daily sales", None, None, None, None, None, None],
    ["Date", "Customer No.", "Customer Name", "Booster A Series 2", None, "Starter Deck", None],
    [None, None, None, "Qty", "amount", "Qty", "amount"],
    ["2020-01-06", "101", "Toko Satu (Pusat)", "720", "30000000", "120", "15000000"],
    [None, "102", "Toko Dua", "-", "-", "60", "7500000"],
    [None, "Total", None, "720", "30000000", "180", "22500000"],
    ["2020-01-14", "999", "Toko Baru", "-360", "-15000000", "12", "-"],
    ["Grand total", None, None, "360", "15000000", "192", "22500000"],
]

# A chain report with two series blocks (invented distribution centres).
CHAIN = [
    ["Chain report", None, None, None, None, None],
    ["Series 1", None, None, None, None, None],
    ["Invoice Date", None, "BOOSTER A", None, "STARTER DECK", None],
    [None, "Distribution Center", "Sales Qty", "amount", "Sales Qty", "amount"],
    ["2020-01-06", "DC BANDUNG-(G027)", "1440", "60000000", "-", "-"],
    [None, "DC BOGOR-(G113)", "-", "-", "240", "-"],
    ["Total", None, "1440", "60000000", "240", "0"],
    ["Series 2", None, None, None, None, None],
    ["Invoice Date", None, "BOOSTER A", None, "STARTER DECK", None],
    [None, "Distribution Center", "Sales Qty", "amount", "Sales Qty", "amount"],
    ["2020-01-13", "DC BANDUNG-(G027)", "360", "15000000", None, None],
    ["Total", None, "360", "15000000", "0", "0"],
]


def test_direct_report_unpivot(spark):
    cells = cells_df(spark, "daily.xlsx", "Sheet1", DIRECT)
    got = sorted((r.invoice_date, r.customer_id, r.sku, r.series_num, r.qty_packs, r.qty_mc, r.amount_million)
                 for r in reports.unpivot_direct_report(cells).collect())
    assert got == [
        (dt.date(2020, 1, 6), "101", "BOOSTER A", "2", D("720.00"), 1.0, 30.0),
        (dt.date(2020, 1, 6), "101", "STARTER DECK", "1", D("120.00"), 1.0, 15.0),
        (dt.date(2020, 1, 6), "102", "STARTER DECK", "1", D("60.00"), 0.5, 7.5),
        (dt.date(2020, 1, 14), "999", "BOOSTER A", "2", D("-360.00"), -0.5, -15.0),
    ]


def test_direct_report_padding_and_fill(spark):
    cells = cells_df(spark, "daily.xlsx", "Sheet1", DIRECT)
    kept_rows = sorted({r.row for r in reports.strip_report_padding(cells).collect()})
    assert kept_rows == [3, 4, 6]
    filled = {r.row: r.invoice_date for r in reports.forward_fill_dates(cells).collect()}
    assert filled == {3: dt.date(2020, 1, 6), 4: dt.date(2020, 1, 6), 6: dt.date(2020, 1, 14)}
    reasons = {(r.row, r.col): r.reason for r in reports.drop_missing_measures(cells).collect()}
    assert reasons[(4, 3)] == "missing both" and reasons[(6, 5)] == "missing amount" and reasons[(3, 3)] is None


def test_chain_report_blocks_and_unpivot(spark):
    cells = reports.chain_report_cells(cells_df(spark, "KEDAIMART_1.xlsx", "Sheet1", CHAIN),
                                       inbox_df(spark, ["KEDAIMART_1.xlsx"]))
    blocks = sorted((r.block, r.start_row, r.end_row, r.series_num) for r in reports.split_report_blocks(cells).collect())
    assert blocks == [(1, 2, 6, "1"), (2, 8, 11, "2")]
    got = sorted((r.invoice_date, r.customer_name, r.sku, r.series_num, r.qty_packs, r.qty_mc, r.amount_million)
                 for r in reports.unpivot_chain_report(cells).collect())
    assert got == [
        (dt.date(2020, 1, 6), "DC BANDUNG-(G027)", "BOOSTER A", "1", D("1440.00"), 2.0, 60.0),
        (dt.date(2020, 1, 6), "DC BOGOR-(G113)", "STARTER DECK", "1", D("240.00"), 2.0, 0.0),
        (dt.date(2020, 1, 13), "DC BANDUNG-(G027)", "BOOSTER A", "2", D("360.00"), 0.5, 15.0),
    ]


def test_sku_rules_and_series(spark):
    df = spark.createDataFrame([("Starter Deck A",), ("Promo Pack 12",), ("Booster B Series 7",)], "header string")
    got = {r.header: (r.sku, r.series_num) for r in df.select(
        "header", reports.classify_sku("header").alias("sku"), reports.extract_series("header").alias("series_num")).collect()}
    assert got == {"Starter Deck A": ("BOOSTER A", "1"), "Promo Pack 12": ("Promo Pack 12", "1"),
                   "Booster B Series 7": ("BOOSTER B", "7")}


def test_routes(spark):
    names = ["customer_master_1.xlsx", "KEDAIMART_sales.XLSX", "daily.xlsx", "~$daily.xlsx", "notes.txt",
             "Kedaimart customer.xlsx"]
    got = {r.file_name: r.route for r in reports.route_files(inbox_df(spark, names)).collect()}
    assert got == {"customer_master_1.xlsx": "master", "KEDAIMART_sales.XLSX": "chain", "daily.xlsx": "direct",
                   "~$daily.xlsx": "ignored", "notes.txt": "ignored", "Kedaimart customer.xlsx": "master"}


def test_outlet_code(spark):
    df = spark.createDataFrame([("DC BANDUNG-(G027)",), ("DC SOLO",), ("DC X (none)",)], "n string")
    got = [r[0] for r in df.select(customers.extract_outlet_code("n")).collect()]
    assert got == ["G027", "DC SOLO", "DC X (none)"]


def test_unknown_customers_and_enrichment(spark):
    lines = reports.unpivot_direct_report(cells_df(spark, "daily.xlsx", "Sheet1", DIRECT))
    master = spark.createDataFrame(
        [("101", "TOKO SATU", "JL A", None, "BOGOR", "JAWA BARAT", "GROSIR", None, 1.0, 2.0, "No_Error", "NON_INDO",
          dt.date(2020, 1, 1)),
         ("102", "TOKO DUA", "JL B", None, None, None, "KIOS", None, None, None, "No_Error", "NON_INDO",
          dt.date(2020, 1, 1))], schemas.CUSTOMERS)
    unknown = [(r.channel, r.customer) for r in quality.unknown_customers(lines, None, master).collect()]
    assert unknown == [("direct", "999")]
    cities = {r.customer_id: r.city for r in quality.enrich_direct_sales(lines, master).collect()}
    assert cities == {"101": "BOGOR", "102": "CITY NA", "999": "CITY NA"}


def test_invalid_lines_are_reported(spark):
    rows = [("direct", "BOOSTER A", "2", "999", "Toko Baru", dt.date(2020, 1, 14), -0.5, D("-360"), D("-15000000"),
             -15.0, None, None, None, None, None, None, 2020, 1, 3, dt.date(2020, 1, 20), "f", 6),
            ("direct", None, "2", "101", "Toko Satu", dt.date(2020, 1, 6), 1.0, D("720"), D("30000000"), 30.0,
             None, None, None, None, None, None, 2020, 1, 2, dt.date(2020, 1, 20), "f", 3)]
    df = spark.createDataFrame(rows, schemas.SALES)
    assert sorted(r.reason for r in quality.invalid_sales(df).collect()) == ["missing sku", "negative quantity"]


def test_reload_adds_nothing(spark):
    lines = reports.unpivot_direct_report(cells_df(spark, "daily.xlsx", "Sheet1", DIRECT)).withColumn(
        "channel", __import__("pyspark.sql.functions", fromlist=["lit"]).lit("direct"))
    flagged = quality.flag_already_loaded(lines, lines)
    assert flagged.where("not already_loaded").count() == 0


def test_geocode_falls_back_to_suffix(spark):
    addr = spark.createDataFrame([("1", "JL X 1, BOGOR, JAWA BARAT, Indonesia")], "id string, full_address string")
    # An invented gazetteer with the city row only, in lower case.
    gaz = spark.createDataFrame([("bogor, jawa barat, indonesia", "Bogor, Jawa Barat, Indonesia", -6.6, 106.8)],
                                schemas.GAZETTEER)
    r = customers.geocode_addresses(addr, gaz, ["id"]).first()
    assert r.matched_address == "BOGOR, JAWA BARAT, Indonesia" and r.latitude == -6.6 and r.needs_confirmation


def test_clean_history_drops_exactly_the_reloads(spark, data_root):
    lines = __import__("niaga.sources.tables", fromlist=["Tables"]).Tables(spark, f"{data_root}/odd").invoice_lines
    kept = quality.clean_sales_history(lines).count()
    reloaded = quality.reloaded_lines(lines).agg(F.sum("copies")).first()[0] or 0
    assert kept == lines.count() - reloaded
