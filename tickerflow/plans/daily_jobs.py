"""The daily entry point: load, select and queue the filings for report writing."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerflow.operators import short_volume as sv
from tickerflow.operators import filings, signals
from tickerflow.plans import filing_jobs, short_volume_jobs, signal_jobs
from tickerflow.plans.load_store import LoadStore
from tickerflow.plans.staging import stage
from tickerflow.session import fresh_path
from tickerflow.sources.filing_feed import feed_entries
from tickerflow.sources.tables import read_table

QUEUE_SCHEMA = ("raw_link string, locale string, form_type string, ticker string, filing_day date, raw_text string, "
                "trade_day date, dp_percentage double, short_spike boolean, shelf_use boolean, "
                "insider_net_30d double, net_selling boolean, n_flags int")


#: The last day that each load run reads, by default: history, one more day, the same again, everything.
LOAD_DAYS = (dt.date(2024, 4, 30), dt.date(2024, 5, 1), dt.date(2024, 5, 1), None)


def load_until(spark: SparkSession, data_dir: str, store: LoadStore, last_day: dt.date | None) -> int:
    """One load run over the feed snapshots and daily files up to ``last_day``, or all of them."""
    snapshots = read_table(spark, data_dir, "filing_feed")
    lines = read_table(spark, data_dir, "short_volume_lines")
    if last_day is not None:
        end = dt.datetime.combine(last_day + dt.timedelta(days=1), dt.time(), dt.timezone.utc)
        snapshots = snapshots.where(F.col("poll_ts") < F.lit(end))
        lines = lines.where(F.col("file_date") <= last_day.strftime("%Y%m%d"))
    first = store.unstored(filings.first_seen_filings(filings.form_test(feed_entries(snapshots))))
    records = filings.records_of(filings.resolve_filings(first, read_table(spark, data_dir, "submissions")))
    return store.load(filings.with_filing_day(records), sv.load_rows(sv.daily_rows(lines)))


def daily_load_runs(spark: SparkSession, data_dir: str, days: Sequence[dt.date | None] = LOAD_DAYS) -> DataFrame:
    """The log of repeated load runs against one store: rows that each run added and the store then held."""
    store = LoadStore(spark, fresh_path(spark, "load_store"))
    for last_day in days:
        load_until(spark, data_dir, store, last_day)
    return store.log().select("run", "table_name", "n_added", "n_stored")


def daily_run(spark: SparkSession, data_dir: str, dates: Sequence[str] | None = short_volume_jobs.DEFAULT_TRADING_DATES,
              store_path: str | None = None) -> DataFrame:
    """Run one day of the pipeline and return the report-writing queue.

    ``store_path`` is the store that earlier runs have filled; without it the run starts a new one.

    1. adds new filing records to the store (keyed by raw_link);
    2. adds the chosen day's short volume to it (keyed by date, ticker);
    3. writes the 200 latest insider trades;
    4. writes the (filing, locale) pairs still lacking a report;
    5. writes the queue for the report writer: each pending pair with the filing's clean
       text and its risk signals, and returns it.

    The filing records are parsed once and staged; the loads, the pending pairs and the
    risk signals all read the staged table.
    """
    out = fresh_path(spark, "daily_run")
    records = stage(spark, filing_jobs.filing_records_view(spark, data_dir), "daily_records")
    day_rows = short_volume_jobs.trading_day_rows(spark, data_dir, dates)
    LoadStore(spark, store_path or f"{out}/store").load(filings.with_filing_day(records), sv.load_rows(day_rows))
    insider = records.where(F.col("form_type") == "4").orderBy(F.desc("first_poll_ts"), "raw_link").limit(200)
    insider.write.parquet(f"{out}/latest_insider")
    pending = signals.pending(records, read_table(spark, data_dir, "filing_reports"))
    pending.write.parquet(f"{out}/pending_reports")
    days = stage(spark, sv.ticker_days(short_volume_jobs.daily_rows_view(spark, data_dir)), "daily_ticker_days")
    risk = signal_jobs.risk_view(records, days)
    queue = (pending.join(filings.with_filing_day(records).select("raw_link", "filing_day", "raw_text"), "raw_link")
             .join(risk.drop("form_type", "ticker", "filing_day"), "raw_link", "left"))
    queue.write.parquet(f"{out}/analysis_queue")
    return spark.read.schema(QUEUE_SCHEMA).parquet(f"{out}/analysis_queue")
