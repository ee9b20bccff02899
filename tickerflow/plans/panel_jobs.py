"""Jobs around the daily feature table per ticker."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerflow.operators import day_panel as ops
from tickerflow.operators.short_volume import ticker_days
from tickerflow.plans import filing_jobs, news_jobs, short_volume_jobs
from tickerflow.plans.staging import stage
from tickerflow.session import fresh_path

FORECAST_START = "2024-05-01"


def _panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored panel, with each row's next trading day."""
    days = ticker_days(short_volume_jobs.daily_rows_view(spark, data_dir))
    events = ops.daily_events(filing_jobs.filing_records_view(spark, data_dir), news_jobs.records_view(spark, data_dir))
    return stage(spark, ops.day_panel(days, events), "ticker_day_panel")


def ticker_day_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Short volume, filings, insider trades and news known before each trading day, per ticker.

    Whatever becomes known on the trading day or later never changes a row, so models and
    backtests can use it as it is.
    """
    return _panel(spark, data_dir).select(*ops.PANEL_COLUMNS)


def spike_forecast(spark: SparkSession, data_dir: str, start: str = FORECAST_START) -> DataFrame:
    """Chance of a short-volume spike on each ticker's next trading day, from ``start`` on.

    The model learns only from rows whose next day lies before ``start`` and is stored, so
    that later days can be rated without fitting it again.
    """
    panel = _panel(spark, data_dir)
    first = F.lit(start).cast("date")
    model = ops.fit_spike_model(panel.where(F.col("next_day") < first))
    if model is not None:
        model.save(fresh_path(spark, "spike_model"))
    return ops.spike_probability(panel.where(F.col("trade_day") >= first), model)
