"""Streaming risk alerts: each filing is judged once, when it is first seen.

The filing stream (see ``streaming.filings``) gives the records of every micro-batch.  They
are judged by the records first seen no later than themselves and by the daily volume
files from before their filing day, and those with a flag are written as alerts:

    context/batch_id=n  latest short volume before each filing of batch n
    alerts/batch_id=n   alerts for the filings of batch n

What counts as known depends on the times in the data, not on the batch, so batch
boundaries and replays change nothing, and no later snapshot or file touches an alert.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickerflow.operators.signals import context_as_known, risk_as_known
from tickerflow.session import storage_root
from tickerflow.sources.tables import TABLE_SCHEMAS
from tickerflow.streaming import filings
from tickerflow.streaming.ledger import read_batches, write_batch

DAYS_SCHEMA = ("ticker string, trade_day date, short_volume bigint, darkpool_volume bigint, dp_percentage double, "
               "file_date string")
ALERT_SCHEMA = ("raw_link string, form_type string, ticker string, filing_day date, trade_day date, dp_percentage double, "
                "short_spike boolean, shelf_use boolean, insider_net_30d double, net_selling boolean, n_flags int")


def process_batch(spark: SparkSession, snapshots: DataFrame, batch_id: int, submissions_path: str, days_path: str,
                  state: str) -> None:
    filings.process_batch(spark, snapshots, batch_id, submissions_path, None, state)
    records = read_batches(spark, f"{state}/records", filings.RECORD_SCHEMA, before=batch_id + 1).drop("raw_text", "filing_title")
    new = records.where(F.col("batch_id") == batch_id)
    days = spark.read.schema(DAYS_SCHEMA).parquet(days_path)
    context = context_as_known(new, days)
    write_batch(context, f"{state}/context", batch_id)
    context = spark.read.schema(context.schema).parquet(f"{state}/context/batch_id={int(batch_id)}")
    risks = risk_as_known(new, records, days, context)
    write_batch(risks.where(F.col("n_flags") > 0), f"{state}/alerts", batch_id)


def start_alert_stream(spark: SparkSession, snapshot_folder: str, submissions_path: str, days_path: str, state: str,
                       checkpoint: str, max_files_per_trigger: int | None = None,
                       available_now: bool = True) -> StreamingQuery:
    """Start the stream; alerts accumulate under ``{state}/alerts``.

    ``days_path`` is the table of ticker days with the date of the file that brought each
    (``operators.short_volume.ticker_days``); it is read again in every batch.
    """
    storage_root(spark)
    reader = spark.readStream.schema(TABLE_SCHEMAS["filing_feed"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    writer = (reader.parquet(snapshot_folder).writeStream
              .foreachBatch(lambda df, n: process_batch(spark, df, n, submissions_path, days_path, state))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="120 seconds")
    return writer.start()


def alerts(spark: SparkSession, state: str) -> DataFrame:
    """Every alert so far."""
    found = read_batches(spark, f"{state}/alerts", ALERT_SCHEMA)
    return spark.createDataFrame([], ALERT_SCHEMA) if found is None else found.drop("batch_id")
