"""Outbox, delivery and the seen-key table of a batch run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerflow.operators import sinks
from tickerflow.operators.incremental import exclude_seen, next_batch_id
from tickerflow.plans import filing_jobs, news_jobs, short_volume_jobs
from tickerflow.plans.staging import stage
from tickerflow.session import fresh_path
from tickerflow.sources.tables import read_table


def outbox_view(spark: SparkSession, data_dir: str) -> DataFrame:
    return sinks.outbox(filing_jobs.filing_records_view(spark, data_dir),
                        short_volume_jobs.short_volume_batches(spark, data_dir),
                        news_jobs.records_view(spark, data_dir))


def outbox_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """JSON messages of filing records, daily batches and news records, written as the
    outbox table and returned from it."""
    path = fresh_path(spark, "outbox")
    outbox_view(spark, data_dir).write.parquet(path)
    return spark.read.schema("endpoint string, key string, payload string").parquet(path)


def webhook_delivery(spark: SparkSession, data_dir: str, base_url: str | None = None,
                     token: str | None = None) -> DataFrame:
    """Deliver the outbox once and return one receipt per message.

    With ``base_url`` the messages are POSTed (a token is then required); without it they
    are dropped as files into a fresh folder under the shared storage folder.  The
    receipts table is written once and returned.
    """
    messages = stage(spark, outbox_view(spark, data_dir), "delivery_outbox")
    if base_url:
        transport = sinks.HttpTransport(base_url, token or "")
    else:
        transport = sinks.FolderTransport(fresh_path(spark, "delivered"))
    path = fresh_path(spark, "receipts")
    sinks.deliver(messages, transport).write.parquet(path)
    return spark.read.schema(sinks.RECEIPT_SCHEMA).parquet(path)


def seen_keys_after_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seen-key table after one batch run of the filing and news jobs.

    New keys (emitted filings, filings rejected for a reason other than a missing
    submission, and emitted stories) get the next batch id; keys already present are
    not added again.
    """
    seen = read_table(spark, data_dir, "seen_keys")
    resolved = stage(spark, filing_jobs.resolved_filings(spark, data_dir).select("raw_link", "poll_form", "reason",
                                                                                "filing_title"), "seen_resolved")
    emitted = exclude_seen(resolved.where(F.col("reason").isNull()), seen, "raw_link").select(
        F.col("raw_link").alias("key"))
    final_rejects = resolved.where(F.col("reason").isNotNull() & (F.col("reason") != "no_submission")).select(
        F.col("raw_link").alias("key"))
    stories = news_jobs.records_view(spark, data_dir).select(F.col("story_id").alias("key"))
    new_keys = exclude_seen(emitted.unionByName(final_rejects).unionByName(stories).distinct(), seen, "key")
    return seen.unionByName(new_keys.withColumn("batch_id", F.lit(next_batch_id(seen)).cast("bigint")))
