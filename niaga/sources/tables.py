"""Scans of stored tables, bound to their declared schemas by column name.

A folder (or object-store prefix) holds one Parquet dataset per table,
``<root>/<name>.parquet``. Reads project and cast every declared column by
name, so a store written with another column order, extra columns or a
partitioned layout reads back the same; Catalyst still prunes the columns a
job does not use and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from niaga import schemas


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select, cast and order columns by name to ``schema``; absent columns are null."""
    have = {c.lower(): c for c in df.columns}
    cols = []
    for f in schema.fields:
        src = have.get(f.name.lower())
        if src is None:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.col(f"`{src}`").cast(f.dataType).alias(f.name))
    return df.select(*cols)


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    df = spark.read.parquet(path)
    return conform(df, schema) if schema is not None else df


class Tables:
    """The input tables of one data set folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.path(name), schemas.TABLES.get(name))

    @property
    def invoice_lines(self) -> DataFrame:
        return self.read("invoice_lines")

    @property
    def customer_snapshots(self) -> DataFrame:
        return self.read("customer_snapshots")

    @property
    def sheet_cells(self) -> DataFrame:
        return self.read("sheet_cells")

    @property
    def inbox_files(self) -> DataFrame:
        return self.read("inbox_files")

    @property
    def gazetteer(self) -> DataFrame:
        return self.read("gazetteer")

    @property
    def chart_documents(self) -> DataFrame:
        return self.read("chart_documents")

    @property
    def dashboard_requests(self) -> DataFrame:
        return self.read("dashboard_requests")


def scan_sales(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored sales table with its declared schema, binding columns by
    name whatever the layout (flat, or partitioned by channel and month)."""
    return read_table(spark, path, schemas.SALES)


def read_sales_jdbc(spark: SparkSession, url: str, table: str, properties: dict,
                    partition_column: str | None = None, lower: int | None = None,
                    upper: int | None = None, num_partitions: int | None = None) -> DataFrame:
    """Read the sales table over JDBC, split into parallel range reads when a
    numeric partition column and its bounds are given."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in properties.items():
        reader = reader.option(k, v)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", lower)
                  .option("upperBound", upper).option("numPartitions", num_partitions))
    return conform(reader.load(), schemas.SALES)
