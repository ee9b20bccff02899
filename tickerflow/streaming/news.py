"""Streaming news job over a folder of landed news snapshots.

A listing of a story is new if the story isn't remembered: on its first listing, and again
once it has not been listed for longer than ``retention``.  Each micro-batch emits the
stories of its new listings, but for those handled before the stream started (the
seen-key table).  Stories are remembered in a ``KeyStore`` with their latest listing;
those whose latest listing is too long ago are forgotten and leave the storage.

Joins are merged: a broadcast in every micro-batch would send the keys of the whole stream
through the driver.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.window import Window

from tickerflow.operators import news as ops
from tickerflow.operators.incremental import exclude_seen, first_seen
from tickerflow.operators.key_store import KeyStore
from tickerflow.session import storage_root
from tickerflow.sources.news_feed import news_stories
from tickerflow.sources.tables import TABLE_SCHEMAS
from tickerflow.streaming.ledger import read_batches, write_batch

KEY_SCHEMA = "key string, known_since timestamp, last_listed timestamp"
#: The row that holds the time of the latest poll; no story has this id.
CLOCK = ""
RECORD_SCHEMA = ("story_id string, source string, ticker string, all_tickers array<string>, title string, news_link string, "
    "published_at bigint, first_poll_ts timestamp")


def new_listings(listings: DataFrame, known: DataFrame, retention: timedelta) -> DataFrame:
    """Mark each (story_id, poll_ts) as ``new`` or not; remembered stories come along with ``known_since``."""
    rows = (listings.select("story_id", "poll_ts", F.lit(None).cast("timestamp").alias("known_since"))
            .unionByName(known.join(listings.select(F.col("story_id").alias("key")).hint("merge"), "key", "left_semi")
                         .select(F.col("key").alias("story_id"), F.col("last_listed").alias("poll_ts"), "known_since")))
    before = F.lag("poll_ts").over(Window.partitionBy("story_id").orderBy("poll_ts", F.desc_nulls_last("known_since")))
    return rows.withColumn("new", F.col("known_since").isNull() & (
        before.isNull() | (F.col("poll_ts") - before > F.lit(retention))))


def process_batch(spark: SparkSession, snapshots: DataFrame, batch_id: int, seen_keys: DataFrame | None,
                  state: str, retention: timedelta) -> None:
    stories = news_stories(snapshots).checkpoint(eager=True)
    store = KeyStore(spark, f"{state}/seen", KEY_SCHEMA)
    listings = new_listings(stories.select("story_id", "poll_ts").distinct(), store.known(batch_id + 1),
                            retention).checkpoint(eager=True)
    new = listings.where("new").select("story_id", "poll_ts")
    first = first_seen(stories.join(new.hint("merge"), ["story_id", "poll_ts"]), ["story_id", "poll_ts"], [-F.col("pos")])
    if seen_keys is not None:
        first = exclude_seen(first.hint("merge"), seen_keys, "story_id")
    write_batch(ops.to_records(first).select(*ops.RECORD_COLUMNS), f"{state}/records", batch_id)
    changes = listings.groupBy(F.col("story_id").alias("key")).agg(
        F.coalesce(F.max(F.when(F.col("new"), F.col("poll_ts"))), F.max("known_since")).alias("known_since"),
        F.max("poll_ts").alias("last_listed"))
    now = snapshots.agg(F.max("poll_ts").alias("t")).select(F.lit(CLOCK).alias("key"), F.col("t").alias("known_since"),
                                                            F.col("t").alias("last_listed"))
    latest = now.first()["last_listed"]
    store.add(batch_id + 1, changes.unionByName(now),
              keep=None if latest is None else F.col("last_listed") >= F.lit(latest - retention))


def remembered_stories(spark: SparkSession, state: str, retention: timedelta) -> DataFrame:
    """The stories remembered after the latest poll, with the time of their latest new listing."""
    rows = KeyStore(spark, f"{state}/seen", KEY_SCHEMA).remembered()
    latest = rows.where(F.col("key") == CLOCK).select(F.col("last_listed").alias("_latest"))
    return (rows.where(F.col("key") != CLOCK).join(F.broadcast(latest))  # one row
            .where(F.col("last_listed") >= F.col("_latest") - F.lit(retention)).select("key", "known_since"))


def start_news_stream(spark: SparkSession, snapshot_folder: str, state: str, checkpoint: str,
                      seen_keys: DataFrame | None = None, retention: timedelta = timedelta(days=365),
                      max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start the stream; records accumulate under ``{state}/records``."""
    storage_root(spark)
    reader = spark.readStream.schema(TABLE_SCHEMAS["news_snapshots"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    writer = (reader.parquet(snapshot_folder).writeStream
              .foreachBatch(lambda df, bid: process_batch(spark, df, bid, seen_keys, state, retention))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def stream_records(spark: SparkSession, state: str) -> DataFrame:
    df = read_batches(spark, f"{state}/records", RECORD_SCHEMA)
    if df is None:
        return spark.createDataFrame([], RECORD_SCHEMA)
    return df.drop("batch_id")
