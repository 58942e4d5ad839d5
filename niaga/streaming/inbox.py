"""Streaming intake of the upload folder.

The stream reads listing rows of arriving files (``file_id, file_name,
folder, modified_at, size_bytes``): from a folder of listing files written
by an uploader, or from ``binaryFile`` metadata via ``listing_from_files``.
Each micro-batch keeps workbooks only, picks the earliest upload of each
(folder, file_name), drops those that are no earlier than what other batches
accepted, appends the rest to the accepted table under its batch id, and
archives the files. Reading the table gives the earliest upload of each name,
so the result does not depend on how the uploads were split into batches.

Replays are safe: a batch's rows are written to ``batch_id=<n>`` with
dynamic partition overwrite, so a batch that is re-run after a failure
replaces its own output instead of adding to it, and the earlier-accepted
check only looks at other batches.
"""

from __future__ import annotations

import sys

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from niaga import schemas
from niaga.config import DEFAULT, Settings
from niaga.operators import reports
from niaga.streaming.source import parquet_stream

# Task code of this module travels with the task, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ACCEPTED = "file_id bigint, folder string, file_name string, modified_at timestamp, route string, batch_id bigint"


def listing_from_files(files: DataFrame) -> DataFrame:
    """Listing rows from a ``binaryFile`` read of the upload folder."""
    return files.select(
        F.xxhash64("path", "modificationTime").alias("file_id"),
        F.regexp_extract("path", r"([^/]+)$", 1).alias("file_name"),
        F.regexp_extract("path", r"^(.*)/[^/]+$", 1).alias("folder"),
        F.col("modificationTime").alias("modified_at"), F.col("length").alias("size_bytes"))


def earliest_workbooks(listing: DataFrame, settings: Settings = DEFAULT, *flags: str) -> DataFrame:
    """Workbooks only; per (folder, file_name) the earliest upload, ties by smaller id, then by ``flags``."""
    wb = listing.where(reports.is_workbook("file_name"))
    best = wb.groupBy("folder", "file_name").agg(
        F.min(F.struct("modified_at", "file_id", *flags)).alias("_first"))
    return best.select(F.col("_first.file_id").alias("file_id"), "folder", "file_name",
                       F.col("_first.modified_at").alias("modified_at"),
                       reports.route("file_name", settings).alias("route"), *(f"_first.{c}" for c in flags))


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def archive_files(accepted: DataFrame, archive_dir: str) -> int:
    """Copies accepted files that exist into ``archive_dir``, as ``<file_id>_<file_name>``; returns how many.

    Tasks copy the files. Originals are left in place: clearing the upload folder belongs to whoever owns it.
    """
    conf = accepted.sparkSession.sparkContext._jsc.hadoopConfiguration()
    default = conf.get("fs.defaultFS").rstrip("/").removesuffix("file:")

    def located(path: str) -> tuple[fs.FileSystem, str]:
        return fs.FileSystem.from_uri(default + path if path.startswith("/") else path)

    def copy(batches):
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                path = f"{row['folder']}/{row['file_name']}"
                # A folder that is not a full path names no file.
                if not path.startswith("/") and ":/" not in path:
                    continue
                source, path = located(path)
                if source.get_file_info(path).type != fs.FileType.File:
                    continue
                target, folder = located(archive_dir)
                target.create_dir(folder, recursive=True)
                fs.copy_files(path, f"{folder}/{row['file_id']}_{row['file_name']}",
                              source_filesystem=source, destination_filesystem=target)
                done.append(row["file_id"])
            yield pa.RecordBatch.from_arrays([pa.array(done, pa.int64())], ["file_id"])

    return accepted.select("file_id", "folder", "file_name").mapInArrow(copy, "file_id bigint").count()


def ingest_inbox(spark: SparkSession, listing_stream: DataFrame, accepted_path: str, checkpoint: str,
                 archive_dir: str | None = None, settings: Settings = DEFAULT, trigger_once: bool = True):
    """Start the intake stream; returns the StreamingQuery."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        stored = stored_uploads(spark, accepted_path)
        known = stored.where(F.col("batch_id") != batch_id).withColumn("is_new", F.lit(False))
        uploads = batch.withColumn("is_new", F.lit(True)).unionByName(known, allowMissingColumns=True)
        (earliest_workbooks(uploads, settings, "is_new").where("is_new").drop("is_new")
         .withColumn("batch_id", F.lit(batch_id).cast("bigint"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(accepted_path))
        if archive_dir:
            archive_files(stored_uploads(spark, accepted_path).where(F.col("batch_id") == batch_id), archive_dir)

    writer = listing_stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if trigger_once else writer.trigger(processingTime="1 minute")
    return writer.start()


def listing_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream of listing rows from the Parquet listing files at ``path``."""
    return parquet_stream(spark, path, schemas.INBOX, files_per_batch)


def stored_uploads(spark: SparkSession, accepted_path: str) -> DataFrame:
    """What each batch accepted; its declared schema lets a table without rows be read."""
    if not _exists(spark, accepted_path):
        return spark.createDataFrame([], ACCEPTED)
    return spark.read.schema(ACCEPTED).parquet(accepted_path)


def accepted_files(spark: SparkSession, accepted_path: str, settings: Settings = DEFAULT) -> DataFrame:
    """One row per accepted name: its earliest upload in any batch."""
    return earliest_workbooks(stored_uploads(spark, accepted_path), settings)
