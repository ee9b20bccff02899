"""Jobs over raw files give the rows of the jobs over tables.  Odd texts are made up for the test."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter
from tickerflow.plans import filing_jobs, short_volume_jobs


def _rows(df):
    return Counter(map(tuple, df.collect()))


def test_filings_from_files(spark, data_root):
    folder = os.path.join(data_root, "odd")
    got = filing_jobs.filings_from_files(spark, folder)
    assert _rows(got) == _rows(filing_jobs.filing_records_view(spark, folder))


def test_short_volume_from_files(spark, data_root):
    folder = os.path.join(data_root, "odd")
    got = short_volume_jobs.short_volume_from_files(spark, folder)
    assert _rows(got) == _rows(short_volume_jobs.daily_rows_view(spark, folder).drop("line_no"))
