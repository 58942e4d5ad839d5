"""Monthly revenue per channel kept current from a stream of appended sales lines.

The streaming aggregation keeps exact decimal sums per (channel, year,
month) in the state store; no watermark is set, so lines for long-closed
months still update their month, unless a cut-off is given. A cut-off looks at a
line's own dates only, so neither batches nor their order matter. State is one row per channel and month,
so complete output mode stays small; each micro-batch overwrites the result
table, which makes a replayed batch harmless. The checkpoint makes a
restart resume where it stopped without counting a row twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from niaga import schemas
from niaga.config import DEFAULT, Settings
from niaga.functions import measures as M
from niaga.streaming.source import parquet_stream


def monthly_state(lines: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    d = F.col("invoice_date")
    return lines.groupBy("channel", F.year(d).alias("year"), F.month(d).alias("month")).agg(
        F.count(F.lit(1)).alias("lines"), M.sum_amount("amount").alias("amount_sum"),
        M.sum_units("sku", "qty_packs", settings).alias("units_sum"))


def loaded_in_time(days: int):
    """Whether a line was loaded at most ``days`` days after the end of its invoice month."""
    return F.col("system_date") <= F.date_add(F.last_day("invoice_date"), days)


def finish_monthly(state: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    return state.select(
        "channel", "year", "month", F.col("lines").cast("bigint").alias("lines"),
        M.dbl(F.coalesce(M.millions_2("amount_sum"), F.lit(0).cast("decimal(24,2)"))).alias("amount_million"),
        M.dbl(F.coalesce(M.cartons_2("units_sum", settings), F.lit(0).cast("decimal(24,2)"))).alias("qty_mc"))


def sales_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream of appended sales lines from the Parquet files at ``path``."""
    return parquet_stream(spark, path, schemas.SALES, files_per_batch)


def stream_monthly_revenue(lines_stream: DataFrame, result_path: str, checkpoint: str,
                           settings: Settings = DEFAULT, trigger_once: bool = True, lateness_days: int | None = None):
    """Start the running aggregate; returns the StreamingQuery. ``lateness_days`` leaves out lines that were loaded later
    after their month's end; changing it needs a new checkpoint."""
    if lateness_days is not None:
        lines_stream = lines_stream.where(loaded_in_time(lateness_days))

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(result_path)

    writer = (monthly_state(lines_stream, settings).writeStream.outputMode("complete")
              .foreachBatch(handle).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if trigger_once else writer.trigger(processingTime="1 minute")
    return writer.start()


def monthly_revenue(spark: SparkSession, result_path: str, settings: Settings = DEFAULT) -> DataFrame:
    return finish_monthly(spark.read.parquet(result_path), settings)
