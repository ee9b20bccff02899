"""Short-volume jobs over the landed lines of the daily files."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from tickerflow.operators import short_volume as ops
from tickerflow.operators.incremental import append_new
from tickerflow.plans.staging import stage, write_partitioned
from tickerflow.session import fresh_path
from tickerflow.sources.raw_files import read_daily_files, write_daily_files
from tickerflow.sources.tables import read_table

DAILY_SCHEMA = ("file_date string, line_no int, trading_date string, ticker string, short_volume bigint, "
                "darkpool_volume bigint, dp_percentage double")
LOAD_SCHEMA = ("trading_date string, ticker string, trade_day date, short_volume bigint, darkpool_volume bigint, "
               "dp_percentage double, file_date string")
STATEMENT_SCHEMA = ("file_date string, trading_date string, ticker string, short_volume bigint, darkpool_volume bigint, "
                    "dp_percentage double")
# Day chosen when no dates are given; the live feed would use yesterday (see previous_day).
DEFAULT_TRADING_DATES = ("20240105",)


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "short_volume_lines")


def short_volume_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole daily job: typed rows written partitioned by file date, plus counts per
    file.  Returns the stored rows."""
    out = fresh_path(spark, "short_volume_daily")
    lines = _lines(spark, data_dir)
    write_partitioned(ops.daily_rows(lines), f"{out}/rows", "file_date")
    ops.file_counts(lines).write.parquet(f"{out}/file_counts")
    return spark.read.schema(DAILY_SCHEMA).parquet(f"{out}/rows").select(*ops.DAILY_COLUMNS)


def daily_rows_view(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.daily_rows(_lines(spark, data_dir))


def previous_day(today: date | None = None) -> str:
    """YYYYMMDD of the calendar day before ``today`` (by default the local clock's)."""
    return ((today or date.today()) - timedelta(days=1)).strftime("%Y%m%d")


def trading_day_rows(spark: SparkSession, data_dir: str,
                     dates: Sequence[str] | None = DEFAULT_TRADING_DATES) -> DataFrame:
    """Typed rows of the chosen files only; a date without a file gives no rows.

    ``dates=None`` picks the file named for the previous calendar day.  The file-date
    filter is applied to the raw lines, so the scan reads only the chosen files.
    """
    chosen = list(dates) if dates else [previous_day()]
    return ops.daily_rows(ops.select_files(_lines(spark, data_dir), chosen))


def rejected_short_volume_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-header lines that give no row, with the reason."""
    return ops.rejected_lines(_lines(spark, data_dir))


def short_volume_file_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, typed rows and dropped lines per landed file."""
    return ops.file_counts(_lines(spark, data_dir))


def repeated_short_volume_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines repeated within one file, with the number of copies."""
    return ops.repeated_lines(_lines(spark, data_dir))


def short_volume_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """One nested, sorted batch of records per landed file."""
    return ops.daily_batches(_lines(spark, data_dir))


def load_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """First arrival per (trading_date, ticker) without writing anything."""
    return ops.load_rows(daily_rows_view(spark, data_dir))


def short_volume_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Idempotent load keyed by (trading_date, ticker), partitioned by trading date.

    The whole input is loaded into an empty table and then loaded again; the second load
    adds nothing because stored keys are never replaced.  Returns the table.
    """
    table = fresh_path(spark, "short_volume_load")
    staged = fresh_path(spark, "short_volume_load_batch")
    load_view(spark, data_dir).write.parquet(staged)
    batch = spark.read.schema(LOAD_SCHEMA).parquet(staged)
    append_new(spark, batch, table, ["trading_date", "ticker"], "trading_date")
    append_new(spark, batch, table, ["trading_date", "ticker"], "trading_date")
    return spark.read.schema(LOAD_SCHEMA).parquet(table).select(*ops.LOAD_COLUMNS)


def _ticker_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.ticker_days(daily_rows_view(spark, data_dir))


def top_short_share_daily(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ten tickers with the highest short share on each trading date."""
    return ops.top_short_share(load_view(spark, data_dir), n)


def short_volume_spikes(spark: SparkSession, data_dir: str, lookback: int = 20, min_days: int = 5,
                        factor: float = 1.5) -> DataFrame:
    """Ticker-days whose short share jumps against the ticker's preceding rows."""
    return ops.short_spikes(_ticker_days(spark, data_dir), lookback, min_days, factor)


def short_share_moving_average(spark: SparkSession, data_dir: str, rows: int = 20) -> DataFrame:
    """Moving pooled short share over each ticker's last ``rows`` rows."""
    return ops.moving_share(_ticker_days(spark, data_dir), rows)


def short_volume_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines whose own date is not their file's date (late corrections)."""
    return ops.late_corrections(daily_rows_view(spark, data_dir))


def latest_short_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most recent row of each ticker."""
    return ops.latest_per_ticker(load_view(spark, data_dir))


def ticker_short_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker over the whole history: days, pooled and maximum short share."""
    return ops.ticker_summary(_ticker_days(spark, data_dir))


def daily_market_short_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled short share of the whole market per trade day, with spike counts."""
    daily = daily_rows_view(spark, data_dir)
    spikes = ops.short_spikes(ops.ticker_days(daily))
    return ops.market_share(ops.load_rows(daily), spikes)


def short_share_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of the short share per trade day."""
    return ops.share_quantiles(load_view(spark, data_dir))


def load_statements(spark: SparkSession, lines: DataFrame, table: str) -> None:
    """Add what the files state to a table of statements, partitioned by file date.

    A file that is loaded again, or after later ones, changes nothing that is stored.
    """
    stated = stage(spark, ops.stated_values(ops.daily_rows(lines)), "statements")
    append_new(spark, stated, table, ["file_date", "trading_date", "ticker"], "file_date")


def short_volume_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every value that a ticker's volume of a day has had, late corrections included.

    The files' statements are stored first; the versions derive from them and are written
    partitioned by the file date that brought them.
    """
    out = fresh_path(spark, "short_volume_history")
    load_statements(spark, _lines(spark, data_dir), f"{out}/statements")
    versions = ops.value_versions(spark.read.schema(STATEMENT_SCHEMA).parquet(f"{out}/statements"))
    write_partitioned(versions, f"{out}/versions", "known_from")
    return spark.read.schema(versions.schema).parquet(f"{out}/versions").select(*versions.columns)


def short_volume_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed rows, read from raw daily files: the lines are landed as such files first."""
    folder = fresh_path(spark, "short_volume_files")
    write_daily_files(_lines(spark, data_dir), folder)
    return ops.rows_without_headers(read_daily_files(spark, folder))
