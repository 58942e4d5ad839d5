"""Declared schemas of the stored tables. Columns are always bound by name."""

from __future__ import annotations

from pyspark.sql import types as T

S, D, DT, I, L, B = T.StringType(), T.DoubleType(), T.DateType(), T.IntegerType(), T.LongType(), T.BooleanType()
DEC = T.DecimalType(18, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SALES = _schema(
    ("channel", S), ("sku", S), ("series_num", S), ("customer_id", S), ("customer_name", S),
    ("invoice_date", DT), ("qty_mc", D), ("qty_packs", DEC), ("amount", DEC), ("amount_million", D),
    ("city", S), ("province", S), ("shop_type", S), ("customer_address", S),
    ("latitude", D), ("longitude", D), ("year", I), ("month", I), ("week_of_month", I),
    ("system_date", DT), ("source_file", S), ("source_row", I),
)

CUSTOMERS = _schema(
    ("customer_id", S), ("customer_name", S), ("customer_address", S), ("formal_address", S),
    ("city", S), ("province", S), ("shop_type", S), ("contact_name", S),
    ("longitude", D), ("latitude", D), ("error_type", S), ("indo_type", S), ("updated_date", DT),
)

CELLS = _schema(("file_name", S), ("sheet", S), ("row", I), ("col", I), ("value", S))

INBOX = _schema(
    ("file_id", L), ("file_name", S), ("folder", S), ("modified_at", T.TimestampType()), ("size_bytes", L),
)

GAZETTEER = _schema(("address", S), ("formal_address", S), ("latitude", D), ("longitude", D))

DOCUMENTS = _schema(
    ("surface", S), ("graph_type", S), ("category", S), ("dt_range", S), ("to_date", S),
    ("from_date", S), ("process_date", DT), ("json_file", S),
)

# Documents as this library stores them: those with data of each company have a part per company.
STORED_DOCUMENTS = T.StructType(DOCUMENTS.fields + [T.StructField("part", S, True)])

REQUESTS = _schema(
    ("request_id", L), ("requested_at", T.TimestampType()), ("surface", S), ("category", S),
    ("date_range", S), ("from_date", S), ("to_date", S),
)

STATUS = _schema(("table_name", S), ("process_date", DT), ("process_status", S))

ERRORS = _schema(("processing_date", DT), ("type", S), ("output_json", S))

TABLES = {
    "invoice_lines": SALES,
    "customer_snapshots": CUSTOMERS,
    "sheet_cells": CELLS,
    "inbox_files": INBOX,
    "gazetteer": GAZETTEER,
    "chart_documents": DOCUMENTS,
    "dashboard_requests": REQUESTS,
}
