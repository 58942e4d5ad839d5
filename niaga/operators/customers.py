"""Customer master: read the uploaded master workbook, normalise, carry
geocodes forward, geocode the rest against a gazetteer, flag problems.

Geocoding is a join: every address is expanded into its comma suffixes
(longest first), joined to the gazetteer on a case- and space-insensitive
key, and the shortest-depth hit wins. Nothing calls an external service.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from niaga.config import DEFAULT, Settings
from niaga.functions import text
from niaga.operators import reports
from niaga.operators.common import join_null_safe

FIELDS = ["customer_id", "customer_name", "customer_address", "city", "province", "shop_type", "contact_name"]
UPPER_FIELDS = ["customer_name", "customer_address", "city", "province", "shop_type", "contact_name", "indo_type"]
# Outlet code inside a DC name: word characters, a digit or '-', word characters.
OUTLET_CODE = r"(?U)\w+[\d\-]\w+"


def extract_outlet_code(name) -> F.Column:
    """The outlet code of a DC name with '(' (first match), else the whole name."""
    n = text.as_col(name)
    code = F.nullif(F.regexp_extract(n, OUTLET_CODE, 0), F.lit(""))
    return F.when(n.contains("("), F.coalesce(code, n)).otherwise(n)


def union_master_sheets(cells: DataFrame, inbox: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Rows of the newest master workbook's direct and chain sheets, by position."""
    master = reports.newest_master(inbox, settings).select("file_name")
    sheets = {settings.direct_master_sheet: "NON_INDO", settings.chain_master_sheet: "INDO"}
    c = cells.join(master, "file_name", "left_semi").where(F.col("sheet").isin(list(sheets)))
    hdr = reports.header_rows(c, (F.col("col") == 0) & F.col("value").isin("Customer No.", "Customer Number"))
    body = reports.non_empty(c).join(hdr, reports.SHEET).where(F.col("row") > F.col("header_row"))
    rows = body.groupBy(*reports.SHEET, "row").agg(
        *[F.max(F.when(F.col("col") == i, F.col("value"))).alias(f) for i, f in enumerate(FIELDS)])
    kind = F.create_map(*[x for k, v in sheets.items() for x in (F.lit(k), F.lit(v))])
    indo = F.element_at(kind, F.col("sheet"))
    return rows.select(
        "sheet", "row", indo.alias("indo_type"),
        F.when(indo == "INDO", extract_outlet_code("customer_name")).otherwise(F.col("customer_id"))
        .alias("customer_id"),
        *FIELDS[1:])


def normalize_master(master: DataFrame) -> DataFrame:
    return master.select("sheet", "row", *[F.upper(c).alias(c) if c in UPPER_FIELDS else F.col(c)
                                          for c in ["indo_type", *FIELDS]])


def full_address(master: DataFrame, settings: Settings = DEFAULT) -> F.Column:
    return F.concat(F.concat_ws(", ", "customer_address", "city", "province"), F.lit(f", {settings.country}"))


def dedupe_customers(master: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """First row per (id, name), nulls equal: direct sheet first, then smallest row."""
    order = F.when(F.col("sheet") == settings.direct_master_sheet, 0).otherwise(1)
    w = Window.partitionBy("customer_id", "customer_name").orderBy(order, "row")
    return master.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def latest_snapshot(snapshots: DataFrame) -> DataFrame:
    newest = snapshots.agg(F.max("updated_date")).scalar()
    return snapshots.where(F.col("updated_date") == newest)


def carry_forward_geocodes(upload: DataFrame, current: DataFrame) -> DataFrame:
    """Formal address and coordinates known for the id in the current master."""
    known = (current.where(F.col("longitude").isNotNull())
             .groupBy("customer_id").agg(F.min(F.struct("formal_address", "longitude", "latitude")).alias("_g")))
    out = upload.join(known, "customer_id", "left")
    return out.select(*upload.columns, F.col("_g.formal_address").alias("formal_address"),
                      F.col("_g.longitude").alias("longitude"), F.col("_g.latitude").alias("latitude"),
                      F.col("_g").isNotNull().alias("carried"))


def geocodable(carried: DataFrame) -> F.Column:
    return (~F.col("carried")) & ((F.col("indo_type") == "INDO") | (
        (F.col("indo_type") == "NON_INDO") & F.col("customer_address").isNotNull() & F.col("city").isNotNull()))


def _match_key(c) -> F.Column:
    return F.lower(text.unicode_trim(c))


def geocode_addresses(addresses: DataFrame, gazetteer: DataFrame, keys: list[str],
                      address_col: str = "full_address") -> DataFrame:
    """First matching suffix of each address (longest first) in the gazetteer.

    ``keys`` identify the address rows. Adds matched_address, formal_address,
    latitude, longitude and needs_confirmation (the full text had no match)."""
    parts = F.split(F.col(address_col), ",")
    n = F.size(parts)
    suffixes = F.transform(
        F.sequence(F.lit(1), F.greatest(n, F.lit(1))),
        lambda i: F.regexp_replace(F.array_join(F.slice(parts, i, n - i + 1), ","), r"(?U)^\s+", ""))
    cands = addresses.select(*keys, F.posexplode(suffixes).alias("_depth", "_cand"))
    gaz = (gazetteer.where(F.col("address").isNotNull())
           .groupBy(_match_key("address").alias("_key"))
           .agg(F.min(F.struct("formal_address", "latitude", "longitude")).alias("_g")))
    hits = (cands.join(gaz, _match_key("_cand") == gaz["_key"], "inner").groupBy(*keys)
            .agg(F.min_by(F.struct("_cand", "_g"), "_depth").alias("_hit"), F.min("_depth").alias("_d")))
    out = join_null_safe(addresses, hits, keys, "left")
    return out.select(
        *addresses.columns,
        F.col("_hit._cand").alias("matched_address"),
        F.col("_hit._g.formal_address").alias("formal_address"),
        F.col("_hit._g.latitude").alias("latitude"), F.col("_hit._g.longitude").alias("longitude"),
        F.coalesce(F.col("_d") != 0, F.lit(True)).alias("needs_confirmation"),
    )


def error_type(looked_up: F.Column, needs_confirmation: F.Column) -> F.Column:
    missing = (F.col("indo_type") == "NON_INDO") & (F.col("customer_address").isNull() | F.col("city").isNull())
    return (F.when(missing, "missing city or address")
            .when(looked_up & F.coalesce(needs_confirmation, F.lit(False)),
                  "address and api calling require double confirmation")
            .otherwise("No_Error"))


def uploaded_master(cells: DataFrame, inbox: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """The newest master upload, normalised, one row per (id, name)."""
    return dedupe_customers(normalize_master(union_master_sheets(cells, inbox, settings)), settings)


def locate_customers(upload: DataFrame, current: DataFrame, gazetteer: DataFrame,
                     settings: Settings = DEFAULT) -> DataFrame:
    """Upload rows with carried or looked-up geocodes and their error flags."""
    carried = carry_forward_geocodes(upload, current).withColumn("full_address", full_address(upload, settings))
    look = carried.withColumn("_look", geocodable(carried))
    to_find = look.where("_look").select("sheet", "row", "full_address")
    found = geocode_addresses(to_find, gazetteer, ["sheet", "row"]).select(
        "sheet", "row", F.col("formal_address").alias("_f_formal"), F.col("latitude").alias("_f_lat"),
        F.col("longitude").alias("_f_lon"), "needs_confirmation", "matched_address")
    out = look.join(found, ["sheet", "row"], "left")
    return out.withColumns({
        "formal_address": F.when(F.col("carried"), F.col("formal_address")).otherwise(F.col("_f_formal")),
        "latitude": F.when(F.col("carried"), F.col("latitude")).otherwise(F.col("_f_lat")),
        "longitude": F.when(F.col("carried"), F.col("longitude")).otherwise(F.col("_f_lon")),
        "error_type": error_type(F.col("_look"), F.col("needs_confirmation")),
    })


def build_customer_master(cells: DataFrame, inbox: DataFrame, snapshots: DataFrame, gazetteer: DataFrame,
                          as_of: dt.date, settings: Settings = DEFAULT) -> DataFrame:
    """The new dated snapshot from the newest master upload (empty without one)."""
    upload = uploaded_master(cells, inbox, settings)
    located = locate_customers(upload, latest_snapshot(snapshots), gazetteer, settings)
    return located.select(
        "customer_id", "customer_name", "customer_address", "formal_address",
        F.coalesce("city", F.lit("CITY NA")).alias("city"), "province", "shop_type", "contact_name",
        "longitude", "latitude", "error_type", "indo_type", F.lit(as_of).alias("updated_date"))


def customer_history(snapshots: DataFrame) -> DataFrame:
    """The snapshots as one history: a row for each run of consecutive snapshots in which a customer has the same details.

    ``valid_to`` is the date of the next snapshot after the run, null if the run reaches the newest. So the customers of
    any snapshot date are the rows that begin by then and have not ended. A customer who returns starts a new row. Of
    repeated rows in a snapshot the one with the smallest details counts.
    """
    customer, details = ["indo_type", "customer_id"], FIELDS[1:]
    # One row for each snapshot.
    in_time = Window.orderBy("updated_date")
    dates = snapshots.select("updated_date").distinct().select(
        "updated_date", F.row_number().over(in_time).alias("_at"), F.lead("updated_date").over(in_time).alias("_next"))
    own = Window.partitionBy(*customer).orderBy("_at")
    same = (F.lag("_at").over(own) == F.col("_at") - 1) & F.lag("_details").over(own).eqNullSafe(F.col("_details"))
    states = (snapshots.groupBy(*customer, "updated_date").agg(F.min(F.struct(*details)).alias("_details")).join(dates, "updated_date")
              .withColumn("_starts", F.when(same, 0).otherwise(1)).withColumn("_run", F.sum("_starts").over(own)))
    return states.groupBy(*customer, "_run").agg(
        F.min("updated_date").alias("valid_from"), F.max_by("_next", "_at").alias("valid_to"), F.first("_details").alias("_details")
    ).select(*customer, "valid_from", "valid_to", "_details.*")
