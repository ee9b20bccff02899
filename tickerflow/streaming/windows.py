"""Hourly counts of newly seen stories per ticker, as a windowed streaming aggregation.

The stream reads the record files written by the news stream, assigns each record to
the one-hour tumbling window of its first poll and counts per (window, ticker).  The
watermark on ``first_poll_ts`` expires window state and, in append mode, each window is
written once when it closes.  Windows still open when a backfill ends are completed by
``flush_open_windows`` from the same records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickerflow.session import storage_root
from tickerflow.streaming.news import RECORD_SCHEMA

COUNT_SCHEMA = "window_start timestamp, ticker string, n_stories bigint"


def hourly_counts(records: DataFrame, watermark: str | None) -> DataFrame:
    """Counts per (hour, ticker); a record written again, as after a restart, counts once."""
    if watermark:
        records = records.withWatermark("first_poll_ts", watermark)
    return (records.dropDuplicates(["story_id", "first_poll_ts"])
            .groupBy(F.window("first_poll_ts", "1 hour"), "ticker")
            .agg(F.count(F.lit(1)).alias("n_stories"))
            .select(F.col("window.start").alias("window_start"), "ticker", "n_stories"))


def start_hourly_ticker_counts(spark: SparkSession, records_folder: str, out: str, checkpoint: str,
                               watermark: str = "1 day", available_now: bool = True) -> StreamingQuery:
    """Append each closed (hour, ticker) count to the Parquet folder ``out``."""
    storage_root(spark)
    stream = spark.readStream.schema(RECORD_SCHEMA).option("recursiveFileLookup", "true").parquet(records_folder)
    writer = (hourly_counts(stream, watermark).writeStream.outputMode("append").format("parquet")
              .option("path", out).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def flush_open_windows(spark: SparkSession, records: DataFrame, emitted: DataFrame) -> DataFrame:
    """Counts of the windows the stream has not closed yet, computed in batch."""
    keys = emitted.select("window_start", "ticker")
    return hourly_counts(records, None).hint("merge").join(keys, ["window_start", "ticker"], "left_anti")
