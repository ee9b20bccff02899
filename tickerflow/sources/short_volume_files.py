"""Daily short-sale volume files: header removal and field splitting.

A file is ``Date|Symbol|ShortVolume|ShortExemptVolume|TotalVolume|Market`` lines.  The
landed table holds one row per line with the file date and the line position.  The line
with the lowest position in a file is its header.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerflow.functions.values import evaluate_once

MIN_FIELDS = 5


def split_lines(lines: DataFrame) -> DataFrame:
    """Mark headers and split every line into fields (see ``split_fields``).

    The per-file header position is a one-row-per-file aggregate; adaptive execution
    broadcasts it while it is small.
    """
    headers = lines.groupBy("file_date").agg(F.min("line_no").alias("_header_no"))
    marked = (lines.join(headers, "file_date")
              .withColumn("is_header", F.col("line_no") == F.col("_header_no"))
              .drop("_header_no"))
    return split_fields(marked)


def split_fields(lines: DataFrame) -> DataFrame:
    """Add ``clean_line`` (one trailing carriage return removed) and ``fields`` (split on '|' with no quoting,
    empty pieces kept).

    The split is evaluated once per line (``evaluate_once``): filters on the fields then
    run where the fields are made instead of being pushed, re-derived, into the scan.
    """
    clean = F.regexp_replace(F.col("line"), r"\r\z", "")
    return evaluate_once(lines, clean_line=clean, fields=F.split(clean, r"\|", -1))
