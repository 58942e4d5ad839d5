"""Reshaping of spreadsheet reports held as a cell table.

The cell table has one row per non-empty cell: (file_name, sheet, row, col,
value). Layout markers are found with aggregates per sheet; rows are
pivoted to a small col -> value map (one entry per column of the sheet);
forward fills are windows per sheet, which a spreadsheet bounds in size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from niaga.config import DEFAULT, Settings
from niaga.functions import calendar as C
from niaga.functions import measures as M
from niaga.functions import text

SHEET = ["file_name", "sheet"]


# ---- routing ------------------------------------------------------------------------

def is_workbook(name) -> F.Column:
    name = text.as_col(name)
    return F.lower(name).endswith(".xlsx") & ~name.startswith("~$")


def route(name, settings: Settings = DEFAULT) -> F.Column:
    """'ignored', 'master', 'chain' or 'direct' from the file name; first rule wins."""
    stem = F.lower(F.substring_index(text.as_col(name), ".", 1))
    return (F.when(~is_workbook(name), "ignored")
            .when(stem.contains(settings.master_keyword), "master")
            .when(stem.contains(settings.chain_keyword), "chain")
            .otherwise("direct"))


def route_files(inbox: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    return inbox.select("file_id", "file_name", route("file_name", settings).alias("route"))


def routed_names(inbox: DataFrame, routes: list[str], settings: Settings = DEFAULT) -> DataFrame:
    """Distinct file names routed to one of ``routes``."""
    return (inbox.select("file_name", route("file_name", settings).alias("route"))
            .where(F.col("route").isin(routes)).select("file_name", "route").distinct())


def newest_master(inbox: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """The newest master upload: greatest modified_at, ties by greater file_id (0 or 1 row)."""
    masters = inbox.where(route("file_name", settings) == "master")
    return masters.agg(F.max_by(F.struct("file_id", "file_name"), F.struct("modified_at", "file_id")).alias("m")) \
        .where(F.col("m").isNotNull()).select("m.file_id", "m.file_name")


def cells_of(cells: DataFrame, files: DataFrame) -> DataFrame:
    return cells.join(files.select("file_name").distinct(), "file_name", "left_semi")


def non_empty(cells: DataFrame) -> DataFrame:
    return cells.where(F.col("value").isNotNull() & (F.col("value") != ""))


# ---- header and padding ---------------------------------------------------------------

def header_rows(cells: DataFrame, marker_cond: F.Column) -> DataFrame:
    """Smallest row per sheet holding the marker."""
    return cells.where(marker_cond).groupBy(*SHEET).agg(F.min("row").alias("header_row"))


def promote_header(cells: DataFrame, inbox: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Cells below each sheet's header row, named by the header cell of their column."""
    files = routed_names(inbox, ["direct", "master"], settings)
    c = cells_of(cells, files).join(files, "file_name")
    marker = (((F.col("route") == "direct") & (F.col("value") == "Date"))
              | ((F.col("route") == "master") & (F.col("col") == 0)
                 & F.col("value").isin("Customer No.", "Customer Number")))
    hdr = header_rows(c, marker)
    c = c.join(hdr, SHEET)
    names = c.where(F.col("row") == F.col("header_row")).select(*SHEET, "col", F.col("value").alias("header"))
    body = c.where(F.col("row") > F.col("header_row"))
    return body.join(names, [*SHEET, "col"], "left").select(*SHEET, "row", "col", "value", "header")


def direct_report_cells(cells: DataFrame, inbox: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    files = routed_names(inbox, ["direct"], settings)
    return cells_of(cells, files).where(F.col("sheet") == "Sheet1")


def direct_layout(cells: DataFrame) -> DataFrame:
    """Per direct sheet: header row and greatest row."""
    return cells.groupBy(*SHEET).agg(
        F.min(F.when(F.col("value") == "Date", F.col("row"))).alias("header_row"),
        F.max("row").alias("last_row"),
    ).where(F.col("header_row").isNotNull())


def kept_direct_rows(cells: DataFrame) -> DataFrame:
    """Data rows of direct sheets: below the sub-header, not a Total row, not the last row."""
    lay = direct_layout(cells)
    totals = cells.where((F.col("col") == 1) & (F.col("value") == "Total")).select(*SHEET, "row").distinct()
    rows = (non_empty(cells).join(lay, SHEET)
            .where((F.col("row") > F.col("header_row") + 1) & (F.col("row") < F.col("last_row")))
            .join(totals, [*SHEET, "row"], "left_anti"))
    return rows


def strip_report_padding(cells: DataFrame) -> DataFrame:
    return kept_direct_rows(cells).select("file_name", "row", "col", "value")


def forward_fill(values: DataFrame, partition: list[str], value_col: str, out: str) -> DataFrame:
    """Carry the last non-null ``value_col`` down the rows of each partition."""
    w = Window.partitionBy(*partition).orderBy("row").rowsBetween(Window.unboundedPreceding, 0)
    return values.withColumn(out, F.last(value_col, ignorenulls=True).over(w))


def _row_maps(cells: DataFrame, keys: list[str]) -> DataFrame:
    """One row per sheet row with a col -> value map."""
    return cells.groupBy(*keys, "row").agg(F.map_from_entries(F.collect_list(F.struct("col", "value"))).alias("cells"))


def forward_fill_dates(cells: DataFrame) -> DataFrame:
    rows = _row_maps(kept_direct_rows(cells).select(*SHEET, "row", "col", "value"), SHEET)
    rows = rows.withColumn("_d", F.try_element_at("cells", F.lit(0)))
    filled = forward_fill(rows, SHEET, "_d", "_date_text")
    return filled.select("file_name", "sheet", "row", C.parse_report_date("_date_text").alias("invoice_date"))


# ---- SKU headers --------------------------------------------------------------------------

def classify_sku(header, settings: Settings = DEFAULT) -> F.Column:
    h = text.as_col(header)
    up = F.upper(h)
    expr = None
    for needle, sku in settings.sku_rules:
        expr = F.when(up.contains(needle), F.lit(sku)) if expr is None else expr.when(up.contains(needle), F.lit(sku))
    return expr.otherwise(h)


def extract_series(header, default: str | None = "1") -> F.Column:
    d = text.first_digit(header)
    return F.coalesce(d, F.lit(default)) if default is not None else d


def direct_sku_headers(cells: DataFrame) -> DataFrame:
    """Header-row cells at col >= 3 of each direct sheet: (file_name, sheet, c, header)."""
    lay = direct_layout(cells)
    return (non_empty(cells).join(lay, SHEET).where((F.col("row") == F.col("header_row")) & (F.col("col") >= 3))
            .select(*SHEET, F.col("col").alias("c"), F.col("value").alias("header")))


def sku_header_rules(cells: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    hdr = direct_sku_headers(cells).select("header").distinct()
    return hdr.select("header", classify_sku("header", settings).alias("sku"),
                      extract_series("header").alias("series_num"))


# ---- direct report unpivot ---------------------------------------------------------------

def _missing(v) -> F.Column:
    return v.isNull() | (v == "") | (v == "-")


def direct_candidates(cells: DataFrame) -> DataFrame:
    """One row per kept row and SKU header column, with its packs and amount text."""
    kept = kept_direct_rows(cells).select(*SHEET, "row", "col", "value")
    rows = _row_maps(kept, SHEET)
    rows = rows.withColumn("_d", F.try_element_at("cells", F.lit(0)))
    rows = forward_fill(rows, SHEET, "_d", "_date_text")
    heads = direct_sku_headers(cells)
    cand = rows.join(heads, SHEET)
    return cand.select(
        *SHEET, "row", F.col("c").alias("col"), "header", "_date_text",
        F.try_element_at("cells", F.lit(1)).alias("_id"), F.try_element_at("cells", F.lit(2)).alias("_name"),
        F.try_element_at("cells", F.col("c")).alias("_packs"),
        F.try_element_at("cells", F.col("c") + 1).alias("_amount"),
    )


def drop_missing_measures(cells: DataFrame) -> DataFrame:
    cand = direct_candidates(cells)
    mp, ma = _missing(F.col("_packs")), _missing(F.col("_amount"))
    return cand.select(
        "file_name", "row", "col", (~mp & ~ma).alias("kept"),
        F.when(mp & ma, "missing both").when(mp, "missing packs").when(ma, "missing amount").alias("reason"))


def _measure(v) -> F.Column:
    return text.as_col(v).try_cast("decimal(18,2)")


def unpivot_direct_report(cells: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Direct report lines: one per customer row and SKU pair with both measures given."""
    cand = direct_candidates(cells)
    lines = cand.where(~_missing(F.col("_packs")) & ~_missing(F.col("_amount")))
    sku = classify_sku("header", settings)
    packs, amount = _measure("_packs"), _measure("_amount")
    return lines.select(
        "file_name", "sheet", "row", "col",
        C.parse_report_date("_date_text").alias("invoice_date"),
        text.dropped_float_suffix("_id").alias("customer_id"),
        F.col("_name").alias("customer_name"),
        sku.alias("sku"), extract_series("header").alias("series_num"),
        packs.alias("qty_packs"), amount.alias("amount"),
        M.qty_mc(sku, packs, settings).alias("qty_mc"), M.amount_million(amount).alias("amount_million"),
    )


# ---- chain report blocks ---------------------------------------------------------------------

def chain_report_cells(cells: DataFrame, inbox: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    files = routed_names(inbox, ["chain"], settings)
    return cells_of(cells, files).withColumn("value", text.unicode_trim("value"))


def split_report_blocks(cells: DataFrame) -> DataFrame:
    """Series blocks per chain sheet: n-th 'Invoice Date' row paired with n-th 'Total' row."""
    starts = cells.where(F.col("value") == "Invoice Date").select(*SHEET, "row").distinct()
    ends = cells.where(F.col("value") == "Total").select(*SHEET, "row").distinct()
    starts = starts.withColumn("block", F.row_number().over(Window.partitionBy(*SHEET).orderBy("row")))
    ends = ends.withColumn("block", F.row_number().over(Window.partitionBy(*SHEET).orderBy("row")))
    blocks = (starts.withColumnRenamed("row", "start_row")
              .join(ends.withColumnRenamed("row", "end_row"), [*SHEET, "block"]))
    titles = (non_empty(cells).groupBy(*SHEET, "row")
              .agg(F.min_by("value", "col").alias("_title")))
    blocks = blocks.join(titles.withColumnRenamed("row", "_trow"),
                         [blocks.file_name == titles.file_name, blocks.sheet == titles.sheet,
                          F.col("_trow") == blocks.start_row - 1], "left") \
        .select(blocks.file_name, blocks.sheet, "block", "start_row", "end_row", "_title")
    return blocks.select(*SHEET, F.col("block").cast("int").alias("block"), "start_row", "end_row",
                         text.first_digit("_title").alias("series_num"))


def chain_candidates(cells: DataFrame) -> DataFrame:
    """One row per data row of a block and SKU header column, with its measures' text."""
    blocks = split_report_blocks(cells)
    rows = _row_maps(non_empty(cells), SHEET)
    marks = blocks.select(*SHEET, F.col("start_row").alias("row"), "block")
    rows = rows.join(marks, [*SHEET, "row"], "full")
    rows = forward_fill(rows, SHEET, "block", "_block").drop("block")
    rows = rows.join(blocks.withColumnRenamed("block", "_block"), [*SHEET, "_block"])
    heads = (rows.where(F.col("row") == F.col("start_row"))
             .select(*SHEET, "_block", F.explode("cells").alias("c", "header"))
             .where(F.col("c") >= 2))
    data = rows.where((F.col("row") > F.col("start_row") + 1) & (F.col("row") < F.col("end_row")))
    data = data.withColumn("_d", F.try_element_at("cells", F.lit(0)))
    data = forward_fill(data, [*SHEET, "_block"], "_d", "_date_text")
    cand = data.join(heads, [*SHEET, "_block"])
    return cand.select(
        *SHEET, "row", F.col("c").alias("col"), "header", "series_num", "_date_text",
        F.try_element_at("cells", F.lit(1)).alias("_name"),
        F.try_element_at("cells", F.col("c")).alias("_packs"),
        F.try_element_at("cells", F.col("c") + 1).alias("_amount"),
    )


def _zero_if_missing(v) -> F.Column:
    return F.when(_missing(text.as_col(v)), F.lit(0).cast("decimal(18,2)")).otherwise(_measure(v))


def drop_zero_measures(cells: DataFrame) -> DataFrame:
    cand = chain_candidates(cells)
    p, a = _zero_if_missing("_packs"), _zero_if_missing("_amount")
    return cand.select("file_name", "row", "col", p.alias("qty_packs"), a.alias("amount"),
                       (~((p == 0) & (a == 0))).alias("kept"))


def unpivot_chain_report(cells: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Chain report lines: per block data row and SKU pair, dropped only when both measures are 0."""
    cand = chain_candidates(cells)
    p, a = _zero_if_missing("_packs"), _zero_if_missing("_amount")
    df = cand.withColumns({"qty_packs": p, "amount": a}).where(
        ~((F.col("qty_packs") == 0) & (F.col("amount") == 0)))
    return df.select(
        "file_name", "sheet", "row", "col", C.parse_report_date("_date_text").alias("invoice_date"),
        F.col("_name").alias("customer_name"), F.col("header").alias("sku"), "series_num",
        "qty_packs", "amount", M.qty_mc("header", "qty_packs", settings).alias("qty_mc"),
        M.amount_million("amount").alias("amount_million"),
    )


def report_lines(cells: DataFrame, inbox: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """The sales lines of all uploaded reports of both channels; chain lines have no customer id."""
    direct = unpivot_direct_report(direct_report_cells(cells, inbox, settings), settings).withColumn("channel", F.lit("direct"))
    chain = unpivot_chain_report(chain_report_cells(cells, inbox, settings), settings).withColumn("channel", F.lit("chain"))
    return direct.unionByName(chain, allowMissingColumns=True).select(
        "channel", "file_name", "row", "col", "invoice_date", "customer_id", "customer_name", "sku", "series_num", "qty_packs", "amount")
