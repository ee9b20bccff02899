"""Streaming short-volume ingest over a folder of landed daily files.

Files arrive whole and in file-date order.  Each micro-batch types its lines, keeps the
first arrival per (trading_date, ticker) within the batch and drops keys that an earlier
batch already stored, so late corrections never replace a stored value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickerflow.operators import short_volume as ops
from tickerflow.session import storage_root
from tickerflow.sources.tables import TABLE_SCHEMAS
from tickerflow.streaming.ledger import read_batches, write_batch

LOAD_SCHEMA = ("trading_date string, ticker string, trade_day date, short_volume bigint, darkpool_volume bigint, "
    "dp_percentage double, file_date string")
KEY_SCHEMA = ("trading_date string, ticker string")


def process_batch(spark: SparkSession, lines: DataFrame, batch_id: int, state: str) -> None:
    rows = ops.load_rows(ops.daily_rows(lines))
    stored = read_batches(spark, f"{state}/rows", KEY_SCHEMA, before=batch_id)
    if stored is not None:
        rows = rows.join(stored.drop("batch_id"), ["trading_date", "ticker"], "left_anti")
    write_batch(rows, f"{state}/rows", batch_id)


def start_short_volume_stream(spark: SparkSession, line_folder: str, state: str, checkpoint: str,
                              max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    storage_root(spark)
    reader = spark.readStream.schema(TABLE_SCHEMAS["short_volume_lines"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    writer = (reader.parquet(line_folder).writeStream
              .foreachBatch(lambda df, bid: process_batch(spark, df, bid, state))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 hour")
    return writer.start()


def stream_rows(spark: SparkSession, state: str) -> DataFrame:
    df = read_batches(spark, f"{state}/rows", LOAD_SCHEMA)
    if df is None:
        return spark.createDataFrame([], LOAD_SCHEMA)
    return df.drop("batch_id")
