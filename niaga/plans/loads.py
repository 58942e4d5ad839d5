"""Load jobs: uploaded reports -> enriched, de-duplicated, validated sales lines.

``store_reports`` appends what a batch of reports adds to the sales table and
writes the load's audit rows. Lines flagged as invalid are reported and still
loaded; lines the sales table already holds are not appended again, so a rerun
adds nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from niaga import schemas
from niaga.config import DEFAULT, Settings
from niaga.functions import calendar as C
from niaga.operators import customers, documents, quality, reports
from niaga.sources.store import PIECE, SalesStore
from niaga.sources.tables import conform


def _finish(lines: DataFrame, channel: str, as_of: dt.date) -> DataFrame:
    d = F.col("invoice_date")
    out = lines.withColumns({
        "channel": F.lit(channel),
        "year": F.year(d), "month": F.month(d), "week_of_month": C.iso_week(d),
        "system_date": F.lit(as_of), "source_file": F.col("file_name"), "source_row": F.col("row"),
    })
    return out


def direct_report_lines(cells: DataFrame, inbox: DataFrame, current: DataFrame, as_of: dt.date,
                        settings: Settings = DEFAULT) -> DataFrame:
    """Reshaped and enriched lines of every uploaded direct report (before de-duplication)."""
    raw = reports.unpivot_direct_report(reports.direct_report_cells(cells, inbox, settings), settings)
    return _finish(quality.enrich_direct_sales(raw, current), "direct", as_of)


def chain_report_lines(cells: DataFrame, inbox: DataFrame, current: DataFrame, as_of: dt.date,
                       settings: Settings = DEFAULT) -> DataFrame:
    raw = reports.unpivot_chain_report(reports.chain_report_cells(cells, inbox, settings), settings)
    enriched = quality.enrich_chain_sales(raw, current).withColumns({
        "customer_id": F.lit(None).cast("string"), "customer_address": F.lit(None).cast("string")})
    return _finish(enriched, "chain", as_of)


def new_lines(batch: DataFrame, history: DataFrame) -> DataFrame:
    """Batch lines that the sales history does not hold yet, as stored rows."""
    flagged = quality.flag_already_loaded(batch, history)
    return conform(flagged.where(~F.col("already_loaded")), schemas.SALES)


def _json(*cols) -> F.Column:
    return F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})


def sales_errors(lines: DataFrame, as_of) -> DataFrame:
    """Audit rows of invalid lines. ``as_of`` is a date or a date column, here and below."""
    return _audit(quality.invalid_sales(lines), as_of, "transaction_error", "customer_name", "sku",
                  F.date_format("invoice_date", "yyyy-MM-dd").alias("invoice_date"), "qty_mc")


def missing_customer_errors(batch: DataFrame, current: DataFrame, as_of) -> DataFrame:
    """Audit rows of customers that the master lacks."""
    unknown = quality.unknown_customers(batch.where(F.col("channel") == "direct"),
                                        batch.where(F.col("channel") == "chain"), current)
    return _audit(unknown, as_of, "missing_customer_error", "customer")


def customer_errors(current: DataFrame, as_of) -> DataFrame:
    """Audit rows of master rows with address problems."""
    return _audit(current.where(F.coalesce(F.col("error_type") != "No_Error", F.lit(True))), as_of,
                  "cusotmer_error_json", "customer_id", "customer_name", "city", "customer_address", "error_type")


def _audit(rows: DataFrame, as_of, kind: str, *cols) -> DataFrame:
    when = F.lit(as_of) if isinstance(as_of, dt.date) else as_of
    return rows.select(when.alias("processing_date"), F.lit(kind).alias("type"), _json(*cols).alias("output_json"))


def staged_reports(store: SalesStore, batch: DataFrame, history: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The batch and those of its lines that neither the store nor ``history``, an older sales table, holds.

    Both are written to the work folder: the history check, the appended lines and the audit rows all read them.
    Of the store, only the span of the batch's invoice dates is read.
    """
    batch = store.stage(batch, "sales-uploads")
    first, last = quality.date_span(batch)
    held = store.sales(first, last, undated=True)
    return batch, store.stage(new_lines(batch, held if history is None else history.unionByName(held)), "sales-batch")


def store_staged(store: SalesStore, batch: DataFrame, new: DataFrame, current: DataFrame, as_of: dt.date) -> None:
    """Appends a batch's new lines to the store and writes the audit rows of ``as_of``.

    Audit rows cover all lines loaded on that date, also by an earlier run, so a repeated load keeps them.
    """
    store.append_sales(new)
    store.write_errors(sales_errors(store.sales(loaded_on=as_of), as_of).unionByName(missing_customer_errors(batch, current, as_of))
                       .unionByName(customer_errors(current, as_of)))


def store_reports(store: SalesStore, batch: DataFrame, current: DataFrame, as_of: dt.date,
                  history: DataFrame | None = None) -> DataFrame:
    """Stores what a batch of report lines adds, with its audit rows, and returns the new lines."""
    batch, new = staged_reports(store, batch, history)
    store_staged(store, batch, new, current, as_of)
    return new


def refresh_custom_ranges(store: SalesStore, cells: DataFrame, inbox: DataFrame, as_of: dt.date, settings: Settings = DEFAULT) -> DataFrame:
    """Loads the waiting reports and drops every stored custom-range chart set that their lines change.

    Returns each stored range with its number of new lines (see ``custom_range_changes``). The chart sets go
    before the lines come: if the job stops in between, its repetition finds the same lines new.
    """
    current = customers.latest_snapshot(store.customers())
    batch = direct_report_lines(cells, inbox, current, as_of, settings).unionByName(
        chain_report_lines(cells, inbox, current, as_of, settings), allowMissingColumns=True)
    batch, new = staged_reports(store, batch)
    changes = store.stage(documents.custom_range_changes(store.documents(), new), "range-changes")
    store.delete_documents(documents.stale_custom_ranges(store.documents(), new))
    store_staged(store, batch, new, current, as_of)
    return changes


def backfill_sales_locations(store: SalesStore, master: DataFrame) -> DataFrame:
    """Gives stored lines without a known city the location that a master holds, and returns these lines.

    Only the pieces of the sales table that hold such lines are written anew, which are apart from those of all other
    lines, and they count from one moment to the next. Afterwards the lines' city is known, so a second run repairs nothing.
    """
    repaired = quality.locate_stored_sales(store.read_pieces(store.pieces()), master).where("located")
    repaired = store.stage(repaired.drop("located"), "located-lines")
    touched = repaired.select(*PIECE).distinct().collect()
    if touched:
        lines = quality.locate_stored_sales(store.read_pieces(touched), master)
        store.commit_pieces(store.write_lines(lines), instead_of=touched)
    return conform(repaired, schemas.SALES)


def error_report(lines: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Error rows of the newest load in the sales table against the current master."""
    as_of = lines.agg(F.max("system_date")).scalar()
    batch, current = lines.where(F.col("system_date") == as_of), customers.latest_snapshot(snapshots)
    return (sales_errors(batch, as_of).unionByName(missing_customer_errors(batch, current, as_of))
            .unionByName(customer_errors(current, as_of)))
