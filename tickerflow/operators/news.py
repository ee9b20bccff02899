"""News job: story elements -> first sighting per story -> ticker-tagged records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tickerflow.functions.values import utc_day_of_epoch_ms
from tickerflow.operators.incremental import exclude_seen, first_seen

SOURCE_NAME = "TickerTick"
TICKER_TAG = "tt:"
RECORD_COLUMNS = ["story_id", "source", "ticker", "all_tickers", "title", "news_link", "published_at",
                  "first_poll_ts"]


def first_sightings(stories: DataFrame) -> DataFrame:
    """One row per story id: the earliest poll, and within a poll the highest position,
    since each poll's stories are handled oldest (last in the feed) first."""
    return first_seen(stories, "story_id", [F.col("poll_ts"), -F.col("pos")])


def ticker_tags(tags) -> F.Column:
    """Tags starting with 'tt:', with every 'tt:' removed and upper-cased; order and
    repeats kept; null tags give an empty list."""
    picked = F.filter(F.coalesce(tags, F.array().cast("array<string>")), lambda t: t.startswith(TICKER_TAG))
    return F.transform(picked, lambda t: F.upper(F.replace(t, F.lit(TICKER_TAG), F.lit(""))))


def to_records(first: DataFrame) -> DataFrame:
    """The delivered news record of each first sighting, plus ``tags`` and ``pos``."""
    return (first.withColumn("all_tickers", ticker_tags(F.col("tags")))
            .select("story_id", F.lit(SOURCE_NAME).alias("source"),
                    F.coalesce(F.get(F.col("all_tickers"), 0), F.lit("MARKET")).alias("ticker"),
                    "all_tickers", F.coalesce("title", F.lit("No Title")).alias("title"),
                    F.coalesce("url", F.lit("")).alias("news_link"),
                    F.coalesce("time", F.lit(0).cast("bigint")).alias("published_at"),
                    F.col("poll_ts").alias("first_poll_ts"), "pos", "tags"))


def news_records(stories: DataFrame, seen: DataFrame | None) -> DataFrame:
    """Records of stories not handled before (with ``pos`` and ``tags`` carried along)."""
    first = first_sightings(stories)
    if seen is not None:
        first = exclude_seen(first, seen, "story_id")
    return to_records(first)


def ingest_counts(snapshots: DataFrame, stories: DataFrame) -> DataFrame:
    """Per distinct poll time: stories listed over all its snapshot rows and stories new there."""
    polls = snapshots.select("poll_ts").distinct()
    listed = stories.groupBy("poll_ts").agg(F.count(F.lit(1)).alias("n_listed"))
    new = first_sightings(stories).groupBy("poll_ts").agg(F.count(F.lit(1)).alias("n_new"))
    return (polls.join(listed, "poll_ts", "left").join(new, "poll_ts", "left")
            .select("poll_ts", F.coalesce("n_listed", F.lit(0)).alias("n_listed"),
                    F.coalesce("n_new", F.lit(0)).alias("n_new")))


def latest(records: DataFrame, n: int = 30) -> DataFrame:
    """The ``n`` newest records by publication time (ties by id); a top-k report."""
    top = records.orderBy(F.desc("published_at"), F.asc("story_id")).limit(n)
    w = Window.orderBy(F.desc("published_at"), F.asc("story_id"))
    return top.select(F.row_number().over(w).alias("rank"), "story_id", "ticker", "title", "published_at")


def dispatch_order(records: DataFrame) -> DataFrame:
    """Sequence of each poll's new stories: highest feed position first."""
    w = Window.partitionBy("first_poll_ts").orderBy(F.desc("pos"), F.asc("story_id"))
    return records.select(F.col("first_poll_ts").alias("poll_ts"), F.row_number().over(w).alias("seq"), "story_id")


def _distinct_tickers(col="all_tickers") -> F.Column:
    return F.filter(F.array_distinct(F.col(col)), lambda t: t != "")


def ticker_daily_counts(records: DataFrame) -> DataFrame:
    """Records naming each ticker per UTC publication day, and how many name it first."""
    dated = records.where(F.col("published_at") != 0).withColumn("day", utc_day_of_epoch_ms(F.col("published_at")))
    per = dated.select("day", "ticker", F.explode(_distinct_tickers()).alias("t"))
    return (per.groupBy("day", F.col("t").alias("ticker"))
            .agg(F.count(F.lit(1)).alias("n_stories"),
                 F.count(F.when(F.col("ticker") == F.col("t"), 1)).alias("n_primary")))


def topic_daily_counts(records: DataFrame) -> DataFrame:
    """Records per raw topic tag (tags not starting with 'tt:') and UTC publication day."""
    dated = records.where(F.col("published_at") != 0).withColumn("day", utc_day_of_epoch_ms(F.col("published_at")))
    topics = F.array_distinct(F.filter(F.coalesce("tags", F.array().cast("array<string>")),
                                       lambda t: t.isNotNull() & ~t.startswith(TICKER_TAG)))
    return (dated.select("day", F.explode(topics).alias("topic"))
            .groupBy("day", "topic").agg(F.count(F.lit(1)).alias("n_stories")))


def ingest_lag(records: DataFrame, late_after_seconds: int = 3600) -> DataFrame:
    """Seconds between publication and the first poll that listed the story."""
    lag = (F.unix_millis(F.col("first_poll_ts")) - F.col("published_at")) / F.lit(1000.0)
    return (records.where(F.col("published_at") > 0)
            .select("story_id", "published_at", "first_poll_ts", lag.alias("lag_seconds"))
            .withColumn("late", F.col("lag_seconds") > late_after_seconds))


def title_revisions(stories: DataFrame) -> DataFrame:
    """Later titles of a story that differ from the one first recorded.

    Sightings are first counted down to one row per story and title.  Their order is a single
    number, so that this needs no sort: a poll lists most stories of the one before again.
    """
    poll = F.coalesce(F.unix_micros("poll_ts"), F.lit(-2 ** 63))
    order = poll.cast("decimal(20,0)") * F.lit(2 ** 31).cast("decimal(10,0)") - F.col("pos")  # as in ``first_sightings``
    titles = stories.groupBy("story_id", "title").agg(F.min(order).alias("_order"), F.min("poll_ts").alias("first_seen_ts"))
    by_story = Window.partitionBy("story_id").orderBy("_order", "title")
    first = F.first(F.coalesce("title", F.lit("No Title"))).over(by_story)
    return (titles.select("story_id", first.alias("first_title"), F.col("title").alias("new_title"), "first_seen_ts")
            .where(F.col("new_title") != F.col("first_title")))


def distinct_tickers_approx(records: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct tickers and exact story count per UTC publication day."""
    dated = records.where(F.col("published_at") > 0).withColumn("day", utc_day_of_epoch_ms(F.col("published_at")))
    stories = dated.groupBy("day").agg(F.count(F.lit(1)).alias("n_stories"))
    tickers = (dated.select("day", F.explode(_distinct_tickers()).alias("t"))
               .groupBy("day").agg(F.approx_count_distinct("t", rsd).alias("approx_tickers")))
    return (stories.join(tickers, "day", "left")
            .select("day", F.coalesce("approx_tickers", F.lit(0).cast("bigint")).alias("approx_tickers"), "n_stories"))


def comentions(records: DataFrame) -> DataFrame:
    """Unordered ticker pairs named together in a record, with counts.

    Pairs are formed inside one record's own ticker set, which is small; the shuffle then
    groups by pair, with partial counts before it.
    """
    tick = _distinct_tickers()
    pairs = F.filter(F.flatten(F.transform(tick, lambda a: F.transform(tick, lambda b: F.struct(a.alias("a"), b.alias("b"))))),
                     lambda p: p["a"] < p["b"])
    return (records.select("published_at", F.explode(pairs).alias("p"))
            .groupBy(F.col("p.a").alias("ticker_a"), F.col("p.b").alias("ticker_b"))
            .agg(F.count(F.lit(1)).alias("n_stories"), F.min("published_at").alias("first_published")))


def comention_edges(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Vertices (all named tickers) and edges linking each ticker of a record to the
    record's smallest ticker: k - 1 edges per record instead of all k * (k - 1) / 2
    pairs, with the same connected components."""
    tick = records.select(_distinct_tickers().alias("t")).where(F.size("t") > 0)
    vertices = tick.select(F.explode("t").alias("v")).distinct()
    edges = (tick.select(F.array_min("t").alias("root"), F.explode("t").alias("v"))
             .where(F.col("v") != F.col("root")).distinct())
    return vertices, edges
