"""Jobs joining filings, short volume, insider trades and news into per-ticker signals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerflow.operators import short_volume as sv
from tickerflow.operators.coverage import coverage_gaps
from tickerflow.operators import signals as ops
from tickerflow.plans import filing_jobs, news_jobs, short_volume_jobs
from tickerflow.plans.staging import stage, write_partitioned
from tickerflow.session import fresh_path
from tickerflow.sources.news_feed import news_stories
from tickerflow.sources.tables import read_table

SIGNALS_SCHEMA = ("raw_link string, form_type string, ticker string, trade_day date, dp_percentage double, "
                  "short_spike boolean, shelf_use boolean, insider_net_30d double, net_selling boolean, n_flags int, "
                  "filing_day date")


def _records(spark: SparkSession, data_dir: str, forms=None) -> DataFrame:
    return filing_jobs.filing_records_view(spark, data_dir, forms)


def _trades(records: DataFrame) -> DataFrame:
    return records.where(F.col("form_type") == "4")


def _insider_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Form 4 records only: other forms are dropped before their submissions are read."""
    return _records(spark, data_dir, ["4"])


def _ticker_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return sv.ticker_days(short_volume_jobs.daily_rows_view(spark, data_dir))


def filings_with_short_volume(spark: SparkSession, data_dir: str, tolerance_days: int = 7) -> DataFrame:
    """Each filing with the issuer's latest short-volume day before the filing day."""
    return ops.with_short_volume(ops.keyed_filings(_records(spark, data_dir)), _ticker_days(spark, data_dir),
                                 tolerance_days)


def shelf_offering_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each 424B5 takedown with the issuer's latest earlier shelf registration.

    Only the four forms involved are parsed, and their keys are staged once because the
    takedowns, the shelves and the final join all read them.
    """
    recs = _records(spark, data_dir, [ops.TAKEDOWN_FORM, *ops.SHELF_FORMS])
    keyed = stage(spark, ops.keyed_filings(recs).select("raw_link", "ticker", "form_type", "filing_day"), "shelf_keys")
    return ops.shelf_offerings(keyed)


def insider_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shares bought, sold and net per issuer and transaction day, with a running net."""
    return ops.net_flow(_insider_records(spark, data_dir))


def top_insider_net_sellers(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The twenty issuers with the largest net insider selling."""
    return ops.top_net_sellers(insider_net_flow(spark, data_dir), n)


def risk_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per filing with short-volume context and the spike, shelf and selling flags.

    The parsed records and the per-ticker daily volume are staged once, since four parts
    of the job read them; the result is written partitioned by filing day.
    """
    records = stage(spark, _records(spark, data_dir).drop("raw_text", "filing_title"), "risk_records")
    days = stage(spark, _ticker_days(spark, data_dir), "risk_ticker_days")
    out = fresh_path(spark, "risk_signals")
    write_partitioned(risk_view(records, days), out, "filing_day")
    return spark.read.schema(SIGNALS_SCHEMA).parquet(out).select(
        "raw_link", "form_type", "ticker", "filing_day", "trade_day", "dp_percentage", "short_spike", "shelf_use",
        "insider_net_30d", "net_selling", "n_flags")


def risk_view(records: DataFrame, days: DataFrame) -> DataFrame:
    """Risk rows of keyed filings from (staged) filing records and ticker days, unwritten."""
    filings = ops.keyed_filings(records)
    context = ops.with_short_volume(filings, days)
    spikes = sv.short_spikes(days)
    shelves = ops.shelf_offerings(filings)
    trailing = ops.trailing_net(filings, ops.net_flow(_trades(records)))
    return ops.risk_flags(context, spikes, shelves, trailing)


def insider_trades_before_spikes(spark: SparkSession, data_dir: str, days: int = 10) -> DataFrame:
    """Insider trades dated within ten days before a short-volume spike of the issuer."""
    spikes = sv.short_spikes(_ticker_days(spark, data_dir))
    return ops.trades_before_spikes(spikes, _insider_records(spark, data_dir), days)


def news_before_spikes(spark: SparkSession, data_dir: str, days: int = 3) -> DataFrame:
    """News naming a ticker in the three days before each of its spikes."""
    spikes = sv.short_spikes(_ticker_days(spark, data_dir))
    return ops.news_before(spikes, news_jobs.records_view(spark, data_dir), days)


def filing_news_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each filing, the stories naming its ticker from the day before to the day after."""
    return ops.news_context(ops.keyed_filings(_records(spark, data_dir)), news_jobs.records_view(spark, data_dir))


def ticker_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker over the whole period: filings, insider net, news mentions, short share."""
    records = stage(spark, _records(spark, data_dir).drop("raw_text", "filing_title"), "activity_records")
    arrivals = stage(spark, sv.first_arrivals(short_volume_jobs.daily_rows_view(spark, data_dir)), "activity_arrivals")
    spikes = sv.short_spikes(sv.ticker_days(arrivals))
    flow = ops.net_flow(_trades(records))
    return ops.activity_summary(records, flow, news_jobs.records_view(spark, data_dir),
                                arrivals.select(*sv.LOAD_COLUMNS), spikes)


def pending_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """(text filing, locale) pairs still lacking a Korean or Japanese report."""
    return ops.pending(_records(spark, data_dir), read_table(spark, data_dir, "filing_reports"))


def short_share_around_filings(spark: SparkSession, data_dir: str, reach: int = 10) -> DataFrame:
    """How the issuers' short share moves in the trading days before and after each kind of filing."""
    filings = stage(spark, ops.keyed_filings(_records(spark, data_dir)).select("ticker", "filing_day", "form_type"),
                    "event_filings")
    return ops.share_around_filings(filings, stage(spark, _ticker_days(spark, data_dir), "event_days"), reach)


def insider_selling_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods in which several insiders of one issuer sold within days of each other."""
    sales = filing_jobs.transactions_with_owners(spark, data_dir).where(F.col("transaction_type") == "Sell")
    return ops.selling_clusters(stage(spark, sales.drop("raw_link", "tx_index"), "insider_sales"))


def feed_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Polls of the filings and news feeds that share no item with the poll before."""
    links = (filing_jobs.feed_entries(spark, data_dir).where(F.col("link") != "")
             .select(F.concat(F.lit("filing:"), "poll_form").alias("feed"), "poll_ts", F.col("link").alias("item")))
    stories = (news_stories(read_table(spark, data_dir, "news_snapshots"))
               .select(F.lit("news").alias("feed"), "poll_ts", F.col("story_id").alias("item")))
    return coverage_gaps(stage(spark, links.unionByName(stories), "feed_items"))
