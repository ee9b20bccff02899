"""Explicit schemas of the landed raw tables and a reader for them.

Each table is one Parquet dataset named ``<name>.parquet`` inside a data folder.  Reading
with an explicit schema avoids inference and keeps column types stable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLE_SCHEMAS: dict[str, str] = {
    # Atom feed snapshots, as polled per form.
    "filing_feed": "poll_ts timestamp, poll_form string, body string",
    # Full-text submission files keyed by their URL.
    "submissions": "submission_link string, content string",
    # Lines of the daily short-sale volume files.
    "short_volume_lines": "file_date string, line_no int, line string",
    # News feed JSON snapshots.
    "news_snapshots": "poll_ts timestamp, body string",
    # Keys handled by earlier runs.
    "seen_keys": "key string, batch_id bigint",
    # Localized reports already produced for filings.
    "filing_reports": "raw_link string, locale string",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table from ``data_dir`` with its explicit schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))
