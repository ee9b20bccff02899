"""Bounded samples for fitting models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_by_hash(df: DataFrame, row_id: str, rows: int) -> DataFrame:
    """About ``rows`` rows, or all if there are fewer, chosen by the hash of their id.

    Each partition filters on its own, so no task or driver gathers more than the sample.
    """
    share = rows / max(1, df.count())
    if share >= 1:
        return df
    return df.where(F.shiftrightunsigned(F.xxhash64(F.col(row_id), F.lit("sample")), 11) < int(share * 2**53))
