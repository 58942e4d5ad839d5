"""Table jobs: each reads a data-set folder and returns one result DataFrame.

Every function takes ``(spark, tables_dir)``, where ``tables_dir`` holds one
Parquet dataset per input table (``invoice_lines.parquet``, ...). They are
thin compositions of the operators; the operators hold the logic.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from niaga.config import DEFAULT
from niaga.functions import measures as M
from niaga.operators import (clustering, customers, dimensions, documents, insights, quality, report_checks, reports, rfm, rollups,
                             series, windows)
from niaga.plans import charts
from niaga.plans import dashboards as dashboards_plan
from niaga.plans import loads
from niaga.session import fresh_folder, reliable_checkpoint
from niaga.sources.store import SalesStore
from niaga.sources.tables import Tables, scan_sales
from niaga.streaming import inbox as inbox_stream
from niaga.streaming import revenue as revenue_stream


def _new_store(spark: SparkSession) -> SalesStore:
    return SalesStore(spark, fresh_folder(spark, "store"))


def _chart_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return windows.chart_lines(Tables(spark, tables_dir).invoice_lines, DEFAULT)


# ---- dimensions and calendar -------------------------------------------------

def clean_dimensions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dimensions.clean_dimensions(Tables(spark, tables_dir).invoice_lines)


def product_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dimensions.product_labels(Tables(spark, tables_dir).invoice_lines)


def order_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dimensions.order_products(Tables(spark, tables_dir).invoice_lines)


def product_styles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dimensions.product_styles(Tables(spark, tables_dir).invoice_lines)


def period_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.period_labels(Tables(spark, tables_dir).invoice_lines)


def week_of_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.week_of_month(Tables(spark, tables_dir).invoice_lines)


def calendar_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.calendar_columns(Tables(spark, tables_dir).invoice_lines)


def convert_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = Tables(spark, tables_dir).invoice_lines
    return lines.select("sku", "qty_packs", "amount").distinct().select(
        "sku", "qty_packs", "amount",
        M.qty_mc("sku", "qty_packs").alias("qty_mc"),
        M.amount_million("amount").alias("amount_million"))


def exclude_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = Tables(spark, tables_dir).invoice_lines
    return windows.exclude_accounts(lines).select(
        "channel", "customer_id", "customer_name", "invoice_date", "sku", "series_num", "amount", "system_date")


def scan_sales_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scan_sales(spark, Tables(spark, tables_dir).path("invoice_lines"))


# ---- windows -------------------------------------------------------------------

def trailing_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return windows.trailing_windows(Tables(spark, tables_dir).invoice_lines)


def filter_date_range(spark: SparkSession, tables_dir: str,
                      from_date: dt.date = dt.date(2021, 1, 1), to_date: dt.date = dt.date(2021, 3, 31)) -> DataFrame:
    lines = Tables(spark, tables_dir).invoice_lines
    return windows.filter_date_range(lines, from_date, to_date).select(
        "channel", "customer_name", "invoice_date", "sku", "series_num", "qty_mc", "amount")


# ---- web chart tables ------------------------------------------------------------

def sales_by_location(spark, tables_dir):
    return rollups.sales_by_location(_chart_lines(spark, tables_dir))


def sales_by_company(spark, tables_dir):
    return rollups.sales_by_company(_chart_lines(spark, tables_dir))


def sales_by_product(spark, tables_dir):
    return rollups.sales_by_product(_chart_lines(spark, tables_dir))


def province_share(spark, tables_dir):
    return rollups.province_share(_chart_lines(spark, tables_dir))


def city_share(spark, tables_dir):
    return rollups.city_share(_chart_lines(spark, tables_dir))


def company_share(spark, tables_dir):
    return rollups.company_share(_chart_lines(spark, tables_dir))


def product_mix(spark, tables_dir):
    return rollups.product_mix(_chart_lines(spark, tables_dir))


def product_by_city(spark, tables_dir):
    return rollups.product_by_city(_chart_lines(spark, tables_dir))


def product_by_company(spark, tables_dir):
    return rollups.product_by_company(_chart_lines(spark, tables_dir))


def product_by_company_in_city(spark, tables_dir):
    return rollups.product_by_company_in_city(_chart_lines(spark, tables_dir))


def province_palette(spark, tables_dir):
    return rollups.province_palette(_chart_lines(spark, tables_dir))


def weekly_product_sales(spark, tables_dir):
    return series.weekly_product_sales(_chart_lines(spark, tables_dir))


def calendar_spine(spark, tables_dir):
    return series.calendar_spine(_chart_lines(spark, tables_dir))


# ---- mobile chart tables -----------------------------------------------------------

def monthly_total(spark, tables_dir):
    return series.monthly_total(_chart_lines(spark, tables_dir))


def monthly_by_province(spark, tables_dir):
    return series.monthly_by_province(_chart_lines(spark, tables_dir))


def monthly_by_city(spark, tables_dir):
    return series.monthly_by_city(_chart_lines(spark, tables_dir))


def monthly_by_company(spark, tables_dir):
    return series.monthly_by_company(_chart_lines(spark, tables_dir))


def monthly_product_sales(spark, tables_dir):
    return series.monthly_product_sales(_chart_lines(spark, tables_dir))


def densify_months(spark, tables_dir):
    return series.densify_months(_chart_lines(spark, tables_dir))


def month_week_drilldown(spark, tables_dir):
    lines = Tables(spark, tables_dir).invoice_lines
    return series.month_week_drilldown(lines.where(F.col("channel") == "chain"))


# ---- uploads and report reshaping ------------------------------------------------------

# Run date of the load jobs when the caller gives none.
RUN_DATE = dt.date(2022, 1, 10)


def route_files(spark, tables_dir):
    return reports.route_files(Tables(spark, tables_dir).inbox_files)


def _direct_cells(spark, tables_dir):
    t = Tables(spark, tables_dir)
    return reports.direct_report_cells(t.sheet_cells, t.inbox_files)


def _chain_cells(spark, tables_dir):
    t = Tables(spark, tables_dir)
    return reports.chain_report_cells(t.sheet_cells, t.inbox_files)


def promote_header(spark, tables_dir):
    t = Tables(spark, tables_dir)
    return reports.promote_header(t.sheet_cells, t.inbox_files)


def strip_report_padding(spark, tables_dir):
    return reports.strip_report_padding(_direct_cells(spark, tables_dir))


def forward_fill_dates(spark, tables_dir):
    return reports.forward_fill_dates(_direct_cells(spark, tables_dir)).drop("sheet")


def classify_sku(spark, tables_dir):
    return reports.sku_header_rules(_direct_cells(spark, tables_dir)).select("header", "sku")


def extract_series(spark, tables_dir):
    return reports.sku_header_rules(_direct_cells(spark, tables_dir)).select("header", "series_num")


def drop_missing_measures(spark, tables_dir):
    return reports.drop_missing_measures(_direct_cells(spark, tables_dir))


def unpivot_direct_report(spark, tables_dir):
    return reports.unpivot_direct_report(_direct_cells(spark, tables_dir)).drop("sheet")


def split_report_blocks(spark, tables_dir):
    return reports.split_report_blocks(_chain_cells(spark, tables_dir))


def drop_zero_measures(spark, tables_dir):
    return reports.drop_zero_measures(_chain_cells(spark, tables_dir))


def unpivot_chain_report(spark, tables_dir):
    return reports.unpivot_chain_report(_chain_cells(spark, tables_dir)).drop("sheet")


# ---- customer master ---------------------------------------------------------------------------

def union_master_sheets(spark, tables_dir):
    t = Tables(spark, tables_dir)
    return customers.union_master_sheets(t.sheet_cells, t.inbox_files)


def extract_outlet_code(spark, tables_dir):
    t = Tables(spark, tables_dir)
    m = customers.union_master_sheets(t.sheet_cells, t.inbox_files)
    return (m.where(F.col("indo_type") == "INDO").select("customer_name").distinct()
            .select("customer_name", customers.extract_outlet_code("customer_name").alias("customer_id")))


def normalize_master(spark, tables_dir):
    t = Tables(spark, tables_dir)
    return customers.normalize_master(customers.union_master_sheets(t.sheet_cells, t.inbox_files))


def full_address(spark, tables_dir):
    m = normalize_master(spark, tables_dir)
    return m.select("sheet", "row", "customer_id", customers.full_address(m).alias("full_address"))


def dedupe_customers(spark, tables_dir):
    return customers.dedupe_customers(normalize_master(spark, tables_dir))


def latest_snapshot(spark, tables_dir):
    return customers.latest_snapshot(Tables(spark, tables_dir).customer_snapshots)


def _upload(spark, tables_dir):
    t = Tables(spark, tables_dir)
    return customers.uploaded_master(t.sheet_cells, t.inbox_files)


def carry_forward_geocodes(spark, tables_dir):
    t = Tables(spark, tables_dir)
    out = customers.carry_forward_geocodes(_upload(spark, tables_dir), customers.latest_snapshot(t.customer_snapshots))
    return out.select("customer_id", "customer_name", "formal_address", "longitude", "latitude", "carried")


def _geocodable(spark, tables_dir):
    t = Tables(spark, tables_dir)
    up = _upload(spark, tables_dir)
    carried = customers.carry_forward_geocodes(up, customers.latest_snapshot(t.customer_snapshots))
    return carried.where(customers.geocodable(carried)).select(
        "customer_id", "customer_name", customers.full_address(carried).alias("full_address"))


def geocodable_customers(spark, tables_dir):
    return _geocodable(spark, tables_dir)


def geocode_addresses(spark, tables_dir):
    t = Tables(spark, tables_dir)
    return customers.geocode_addresses(_geocodable(spark, tables_dir), t.gazetteer,
                                       ["customer_id", "customer_name"]).drop("full_address")


def flag_customer_errors(spark, tables_dir):
    t = Tables(spark, tables_dir)
    located = customers.locate_customers(_upload(spark, tables_dir), customers.latest_snapshot(t.customer_snapshots),
                                         t.gazetteer)
    return located.select("customer_id", "customer_name", F.coalesce("city", F.lit("CITY NA")).alias("city"),
                          "error_type")


def build_customer_master(spark, tables_dir, as_of: dt.date = RUN_DATE):
    """Writes the new dated master and its address errors to a new store; returns the stored snapshot."""
    t, store = Tables(spark, tables_dir), _new_store(spark)
    store.write_snapshot(customers.build_customer_master(t.sheet_cells, t.inbox_files, t.customer_snapshots,
                                                         t.gazetteer, as_of))
    store.write_errors(loads.customer_errors(store.customers(), as_of))
    return store.customers()


# ---- loads and quality --------------------------------------------------------------------------

def _current(spark, tables_dir):
    return customers.latest_snapshot(Tables(spark, tables_dir).customer_snapshots)


def enrich_direct_sales(spark, tables_dir):
    lines = reports.unpivot_direct_report(_direct_cells(spark, tables_dir))
    return quality.enrich_direct_sales(lines, _current(spark, tables_dir)).select(
        "file_name", "row", "col", "customer_id", "city", "province", "shop_type", "customer_address",
        "latitude", "longitude")


def enrich_chain_sales(spark, tables_dir):
    lines = reports.unpivot_chain_report(_chain_cells(spark, tables_dir))
    return quality.enrich_chain_sales(lines, _current(spark, tables_dir)).select(
        "file_name", "row", "col", "customer_name", "city", "province", "shop_type", "latitude", "longitude")


def unknown_customers(spark, tables_dir):
    return quality.unknown_customers(reports.unpivot_direct_report(_direct_cells(spark, tables_dir)),
                                     reports.unpivot_chain_report(_chain_cells(spark, tables_dir)),
                                     _current(spark, tables_dir))


def drop_already_loaded(spark, tables_dir):
    d = reports.unpivot_direct_report(_direct_cells(spark, tables_dir)).withColumn("channel", F.lit("direct"))
    c = reports.unpivot_chain_report(_chain_cells(spark, tables_dir)).withColumn("channel", F.lit("chain"))
    batch = d.unionByName(c, allowMissingColumns=True)
    out = quality.flag_already_loaded(batch, Tables(spark, tables_dir).invoice_lines)
    return out.select("channel", "file_name", "row", "col", "already_loaded")


def _load(spark, tables_dir, report_lines, as_of):
    """Loads one channel's reports into a new store; lines of the given sales table are not loaded again."""
    t, store = Tables(spark, tables_dir), _new_store(spark)
    current = customers.latest_snapshot(t.customer_snapshots)
    batch = report_lines(t.sheet_cells, t.inbox_files, current, as_of)
    loads.store_reports(store, batch, current, as_of, t.invoice_lines)
    return store.sales()


def load_direct_report(spark, tables_dir, as_of: dt.date = RUN_DATE):
    """Stores the new lines of all direct reports, and audit rows; returns the stored lines."""
    return _load(spark, tables_dir, loads.direct_report_lines, as_of)


def load_chain_report(spark, tables_dir, as_of: dt.date = RUN_DATE):
    """Stores the new lines of all chain reports, and audit rows; returns the stored lines."""
    return _load(spark, tables_dir, loads.chain_report_lines, as_of)


def invalid_sales(spark, tables_dir):
    return quality.invalid_sales(Tables(spark, tables_dir).invoice_lines).select(
        "channel", "customer_name", "sku", "invoice_date", "qty_mc", "reason")


def reloaded_lines(spark, tables_dir):
    return quality.reloaded_lines(Tables(spark, tables_dir).invoice_lines)


def error_report(spark, tables_dir):
    """Writes the newest load's audit rows to a new store and returns the stored rows."""
    t, store = Tables(spark, tables_dir), _new_store(spark)
    store.write_errors(loads.error_report(t.invoice_lines, t.customer_snapshots))
    return store.errors()


# ---- segmentation ----------------------------------------------------------------------------------

def rfm_features(spark, tables_dir):
    return rfm.rfm_features(Tables(spark, tables_dir).invoice_lines)


def _features(spark, tables_dir):
    """Customer features materialised once in the shared folder for the passes that follow."""
    return reliable_checkpoint(rfm_features(spark, tables_dir))


def rfm_scores(spark, tables_dir):
    return rfm.rfm_scores(_features(spark, tables_dir)).select(
        *rfm.KEYS, "R_score", "F_score", "M_score", "RFM_score")


def rfm_scores_approx(spark, tables_dir, accuracy: int = 10_000):
    return rfm.rfm_scores(_features(spark, tables_dir), approx_accuracy=accuracy).select(
        *rfm.KEYS, "R_score", "F_score", "M_score", "RFM_score")


def scale_features(spark, tables_dir):
    return rfm.scale_features(_features(spark, tables_dir))


def cluster_ward(spark, tables_dir):
    return clustering.cluster_ward(scale_features(spark, tables_dir))


def cluster_kmeans(spark, tables_dir):
    return clustering.cluster_kmeans(scale_features(spark, tables_dir))


def cluster_gmm(spark, tables_dir):
    return clustering.cluster_gmm(rfm_features(spark, tables_dir))


# ---- documents and requests --------------------------------------------------------------------------

def latest_documents(spark, tables_dir):
    return documents.latest_documents(Tables(spark, tables_dir).chart_documents)


def publish_documents(spark, tables_dir):
    """Publishes the newest documents over the stored ones, in a new store, and returns what it holds."""
    docs = Tables(spark, tables_dir).chart_documents
    newest = docs.agg(F.max("process_date")).scalar()
    store = _new_store(spark)
    store.publish_documents(documents.upsert_documents(docs, docs.where(F.col("process_date") == newest)))
    return store.documents().drop("part")


def reject_bad_requests(spark, tables_dir):
    return documents.reject_bad_requests(Tables(spark, tables_dir).dashboard_requests)


def serve_dashboard_requests(spark, tables_dir):
    t = Tables(spark, tables_dir)
    return documents.serve_dashboard_requests(t.dashboard_requests, t.chart_documents)


def invalidate_custom_ranges(spark, tables_dir):
    """Deletes the custom ranges that the newest load makes stale from a copy of the store; returns their keys."""
    t, store = Tables(spark, tables_dir), _new_store(spark)
    store.seed(documents=t.chart_documents)
    lines = t.invoice_lines
    newest = lines.agg(F.max("system_date")).scalar()
    stale = store.stage(documents.stale_custom_ranges(store.documents(), lines.where(F.col("system_date") == newest)), "stale")
    store.delete_documents(stale)
    return stale


def custom_range_documents(spark, tables_dir, surface: str = "web", category: str = "non_indo",
                           from_date: str = "2021-01-01", to_date: str = "2021-03-31",
                           process_date: dt.date = RUN_DATE):
    """Lists a range's documents in a copy of the store, which builds and stores them first if it has none."""
    t, store = Tables(spark, tables_dir), _new_store(spark)
    store.seed(documents=t.chart_documents)
    return dashboards_plan.custom_range_documents(store, t.invoice_lines, surface, category, from_date, to_date,
                                                  process_date)


def _chart_sums(spark, tables_dir):
    return dashboards_plan.stored_chart_sums(windows.window_lines(Tables(spark, tables_dir).invoice_lines, once=True))


def web_dashboard(spark, tables_dir, process_date: dt.date = RUN_DATE):
    return dashboards_plan.web_dashboard(_chart_sums(spark, tables_dir), process_date)


def mobile_dashboard(spark, tables_dir, process_date: dt.date = RUN_DATE):
    return dashboards_plan.mobile_dashboard(_chart_sums(spark, tables_dir), process_date)


def rfm_dashboard(spark, tables_dir, process_date: dt.date = RUN_DATE):
    return dashboards_plan.rfm_dashboard(Tables(spark, tables_dir).invoice_lines, process_date)


def sales_chart_documents(spark, tables_dir, process_date: dt.date = RUN_DATE):
    """Stores the sales charts as JSON in a new store; returns their datasets."""
    store = _new_store(spark)
    drawn = store.stage(charts.sales_charts(_chart_sums(spark, tables_dir), Tables(spark, tables_dir).invoice_lines), "charts")
    charts.store_charts(store, drawn, process_date)
    return drawn


def records_to_json(spark, tables_dir):
    shares = rollups.province_share(_chart_lines(spark, tables_dir))
    return documents.records_to_json(
        shares, ["channel", "dt_range"], ["province", "qty_mc", "amount_million", "percentage"], ["province"],
        "all provinces within city", {"total_revenue": F.first("total_revenue")})


# ---- streams -------------------------------------------------------------------------------------------------

def ingest_inbox(spark, tables_dir):
    base = fresh_folder(spark, "inbox")
    q = inbox_stream.ingest_inbox(spark, inbox_stream.listing_stream(spark, Tables(spark, tables_dir).path("inbox_files")),
                                  f"{base}/accepted", f"{base}/checkpoint", f"{base}/archive")
    q.awaitTermination()
    return inbox_stream.accepted_files(spark, f"{base}/accepted")


def stream_monthly_revenue(spark, tables_dir, lateness_days: int | None = None):
    base = fresh_folder(spark, "monthly")
    q = revenue_stream.stream_monthly_revenue(
        revenue_stream.sales_stream(spark, Tables(spark, tables_dir).path("invoice_lines")),
        f"{base}/result", f"{base}/checkpoint", lateness_days=lateness_days)
    q.awaitTermination()
    return revenue_stream.monthly_revenue(spark, f"{base}/result")


def clean_sales_history(spark, tables_dir):
    return quality.clean_sales_history(Tables(spark, tables_dir).invoice_lines)


def stream_monthly_revenue_watermarked(spark, tables_dir):
    """The monthly revenue without lines that were loaded over 31 days after their month's end."""
    return stream_monthly_revenue(spark, tables_dir, lateness_days=31)


# ---- histories and questions to the sales history ------------------------------------------------------------

def customer_history(spark, tables_dir):
    return customers.customer_history(Tables(spark, tables_dir).customer_snapshots)


def segment_transitions(spark, tables_dir):
    return rfm.segment_transitions(Tables(spark, tables_dir).invoice_lines)


def revenue_change(spark, tables_dir):
    return insights.revenue_change(Tables(spark, tables_dir).invoice_lines)


def overdue_customers(spark, tables_dir):
    return insights.overdue_customers(Tables(spark, tables_dir).invoice_lines)


def series_launches(spark, tables_dir):
    return insights.series_launches(Tables(spark, tables_dir).invoice_lines)


def forecast_product_sales(spark, tables_dir):
    return insights.forecast_product_sales(Tables(spark, tables_dir).invoice_lines)


def reconcile_reports(spark, tables_dir):
    return report_checks.reconcile_reports(_direct_cells(spark, tables_dir))


def resent_reports(spark, tables_dir):
    t = Tables(spark, tables_dir)
    return report_checks.resent_reports(reports.report_lines(t.sheet_cells, t.inbox_files), t.invoice_lines)


# ---- changes of a stored sales table --------------------------------------------------------------------------

def _filled_store(spark, tables_dir):
    t, store = Tables(spark, tables_dir), _new_store(spark)
    store.seed(sales=t.invoice_lines, customers=t.customer_snapshots)
    return t, store


def backfill_sales_locations(spark, tables_dir, as_of: dt.date = RUN_DATE):
    """Repairs stored lines without a known city from the uploaded master, in a copy of the sales table; returns these lines."""
    t, store = _filled_store(spark, tables_dir)
    master = store.stage(customers.build_customer_master(t.sheet_cells, t.inbox_files, t.customer_snapshots, t.gazetteer, as_of), "master")
    return loads.backfill_sales_locations(store, master).select(
        "channel", "customer_id", "customer_name", "invoice_date", "sku", "series_num", "qty_packs", "amount", "system_date",
        "source_file", "source_row", "city", "province", "shop_type", "customer_address", "latitude", "longitude")


def update_sales_summary(spark, tables_dir, as_of: dt.date = RUN_DATE):
    """Loads the waiting reports into a copy of the sales table; returns the weekly sums that this changes, before and after."""
    t, store = _filled_store(spark, tables_dir)
    before, current = store.pieces(), _current(spark, tables_dir)
    batch = loads.direct_report_lines(t.sheet_cells, t.inbox_files, current, as_of).unionByName(
        loads.chain_report_lines(t.sheet_cells, t.inbox_files, current, as_of), allowMissingColumns=True)
    loads.store_reports(store, batch, current, as_of)
    return store.changed_sums(before)
