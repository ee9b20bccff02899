"""Report jobs: a risk analysis per pending filing and its Korean and Japanese reports.

Both jobs start from the same inputs: the text filings that still lack a report in one
of the report locales, their clean text and their risk signals.  The filing records and
the per-ticker daily volume are staged once, since the pending pairs, the signals and
the inputs all read them.  Results are written once and returned from the stored table,
so a model behind a user writer is called once per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tickerflow.operators import reports as ops
from tickerflow.operators import short_volume as sv
from tickerflow.operators import signals
from tickerflow.plans import filing_jobs, short_volume_jobs, signal_jobs
from tickerflow.plans.staging import stage
from tickerflow.session import fresh_path
from tickerflow.sources.tables import read_table

ANALYSIS_SCHEMA = ("raw_link string, form_type string, ticker string, filing_day date, n_flags int, "
                   "risk_level string, risk_terms array<string>, analysis string, writer string")
REPORT_SCHEMA = ("raw_link string, locale string, form_type string, ticker string, filing_day date, "
                 "risk_level string, report string, writer string")


def _pending_inputs(spark: SparkSession, data_dir: str, terms: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    records = stage(spark, filing_jobs.filing_records_view(spark, data_dir), "report_records")
    days = stage(spark, sv.ticker_days(short_volume_jobs.daily_rows_view(spark, data_dir)), "report_ticker_days")
    pairs = signals.pending(records, read_table(spark, data_dir, "filing_reports"), ops.REPORT_LOCALES)
    risk = signal_jobs.risk_view(records, days)
    return pairs, ops.analysis_inputs(pairs, records, risk, terms)


def filing_llm_analysis(spark: SparkSession, data_dir: str, writer: ops.Writer | None = None,
                        terms: Sequence[str] = tuple(filing_jobs.RISK_TERMS)) -> DataFrame:
    """A risk analysis of each filing still lacking a report.

    ``writer`` (a callable from a pandas batch of input rows to one text per row, such as
    a model client) writes the analysis; without it the built-in writer states the
    filing's signals and risk terms in English.
    """
    _, inputs = _pending_inputs(spark, data_dir, terms)
    out = fresh_path(spark, "filing_analysis")
    ops.analyses(inputs, writer).write.parquet(out)
    return spark.read.schema(ANALYSIS_SCHEMA).parquet(out)


def report_translation(spark: SparkSession, data_dir: str, translator: ops.Writer | None = None,
                       terms: Sequence[str] = tuple(filing_jobs.RISK_TERMS)) -> DataFrame:
    """One localized report per pending (filing, locale) pair, in Korean or Japanese.

    ``translator`` receives each pair's English report (column ``analysis``) and its
    ``locale`` and returns the localized text; without it the built-in writer renders
    the report in the locale directly.
    """
    pairs, inputs = _pending_inputs(spark, data_dir, terms)
    out = fresh_path(spark, "filing_reports_localized")
    ops.localized_reports(pairs, inputs, translator).write.parquet(out)
    return spark.read.schema(REPORT_SCHEMA).parquet(out)
