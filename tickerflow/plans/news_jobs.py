"""News jobs over the landed feed snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerflow.operators import news as ops
from tickerflow.operators.graph import connected_components
from tickerflow.operators.incremental import next_batch_id
from tickerflow.session import fresh_path
from tickerflow.sources import news_feed
from tickerflow.sources.tables import read_table

RECORDS_SCHEMA = ("story_id string, source string, ticker string, all_tickers array<string>, title string, "
                  "news_link string, published_at bigint, first_poll_ts timestamp")


def news_stories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every kept story element of every snapshot row, with poll time and position."""
    return news_feed.news_stories(read_table(spark, data_dir, "news_snapshots"))


def rejected_news_stories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unusable snapshots and story elements without an id, with the reason."""
    return news_feed.rejected_stories(read_table(spark, data_dir, "news_snapshots"))


def records_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """News records of unseen stories (with ``pos`` and ``tags``), without writing."""
    return ops.news_records(news_stories(spark, data_dir), read_table(spark, data_dir, "seen_keys"))


def news_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole news job.

    Writes the records table, the handled ids as seen keys under the next batch id and
    the per-poll story counts; returns the stored records.
    """
    out = fresh_path(spark, "news_records")
    snapshots = read_table(spark, data_dir, "news_snapshots")
    seen = read_table(spark, data_dir, "seen_keys")
    stories = news_feed.news_stories(snapshots)
    records = ops.news_records(stories, seen).select(*ops.RECORD_COLUMNS)
    records.write.parquet(f"{out}/records")
    stored = spark.read.schema(RECORDS_SCHEMA).parquet(f"{out}/records")
    stored.select(F.col("story_id").alias("key"),
                  F.lit(next_batch_id(seen)).cast("bigint").alias("batch_id")).write.parquet(f"{out}/seen_keys")
    ops.ingest_counts(snapshots, stories).write.parquet(f"{out}/ingest_counts")
    return stored


def news_ingest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per poll: stories listed and stories new at that poll (earlier runs ignored)."""
    snapshots = read_table(spark, data_dir, "news_snapshots")
    return ops.ingest_counts(snapshots, news_feed.news_stories(snapshots))


def latest_stories(spark: SparkSession, data_dir: str, n: int = 30) -> DataFrame:
    """The 30 newest news records by publication time."""
    return ops.latest(records_view(spark, data_dir), n)


def news_dispatch_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order in which each poll's new stories are sent."""
    return ops.dispatch_order(records_view(spark, data_dir))


def news_ticker_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records naming each ticker per UTC publication day."""
    return ops.ticker_daily_counts(records_view(spark, data_dir))


def news_topic_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per topic tag and UTC publication day."""
    return ops.topic_daily_counts(records_view(spark, data_dir))


def news_ingest_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay between publication and first sighting, per story."""
    return ops.ingest_lag(records_view(spark, data_dir))


def story_title_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stories listed again with a different title."""
    return ops.title_revisions(news_stories(spark, data_dir))


def news_distinct_tickers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct tickers in the news per UTC publication day."""
    return ops.distinct_tickers_approx(records_view(spark, data_dir))


def ticker_comentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticker pairs named together in news records."""
    return ops.comentions(records_view(spark, data_dir))


def ticker_comention_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of tickers linked directly or indirectly by co-mentions."""
    vertices, edges = ops.comention_edges(records_view(spark, data_dir))
    labels = connected_components(vertices, edges)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "label").select(F.col("v").alias("ticker"), F.col("label").alias("group_ticker"),
                                              "group_size")
