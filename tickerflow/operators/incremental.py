"""First-arrival deduplication, exclusion of handled keys and idempotent appends."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


def first_seen(df: DataFrame, key: str | Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the row with the smallest ``order``.

    ``min_by`` over a struct is an ordinary aggregate, so each task reduces its own rows
    before the shuffle and a key listed many times costs one row per task, not one per
    listing.
    """
    keys = [key] if isinstance(key, str) else list(key)
    cols = df.columns
    best = F.min_by(F.struct(*[F.col(c) for c in cols]), F.struct(*order))
    return df.groupBy(*keys).agg(best.alias("_first")).select([F.col(f"_first.{c}").alias(c) for c in cols])


def exclude_seen(df: DataFrame, seen: DataFrame, key: str, seen_key: str = "key") -> DataFrame:
    """Rows whose ``key`` is not among the handled keys (exact comparison).

    A key may be recorded by several runs; the handled keys are made distinct first (a
    partial aggregation), so a key stored many times is one row in the join.
    """
    handled = seen.select(F.col(seen_key).alias("_seen_key")).where(F.col("_seen_key").isNotNull()).distinct()
    return df.join(handled, df[key] == handled["_seen_key"], "left_anti")


def next_batch_id(seen: DataFrame) -> int:
    """The batch id after the largest one recorded (0 for an empty table).

    One aggregated number comes back to the driver; it is then a literal in the plan, so
    tagging new keys with it needs no join.
    """
    last = seen.agg(F.max("batch_id")).first()[0]
    return 0 if last is None else int(last) + 1


def _key_match(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


def read_if_exists(spark: SparkSession, path: str, schema) -> DataFrame | None:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return None


def only_touched(stored: DataFrame, batch: DataFrame, column: str, most: int = 5000) -> DataFrame:
    """``stored`` cut to the partitions that rows of ``batch`` could be in.

    The batch's values of the partition column are days, so there are few of them; they
    become a filter that prunes the scan.  Beyond ``most`` values, as odd data may hold,
    the whole table is read.
    """
    values = [r[0] for r in batch.select(column).distinct().limit(most + 1).collect()]
    return stored if len(values) > most or None in values else stored.where(F.col(column).isin(values))


def append_new(spark: SparkSession, batch: DataFrame, path: str, keys: Sequence[str],
               partition_by: str | Sequence[str] | None = None) -> int | None:
    """Idempotent append: write the batch rows whose keys the table does not hold yet.

    Rows already stored are never replaced, so the first arrival of a key wins and
    loading the same batch again adds nothing.  The batch must hold one row per key.
    The anti-join reads only the key columns of the table, and if a key is also the
    partition column, only the partitions that the batch can touch.
    """
    existing = read_if_exists(spark, path, batch.schema)
    parts = [partition_by] if isinstance(partition_by, str) else list(partition_by or [])
    new_rows = batch
    if existing is not None:
        for part in set(parts) & set(keys):
            existing = only_touched(existing, batch, part)
        stored = existing.select(*keys)
        new_rows = batch.join(stored, _key_match(batch, stored, keys), "left_anti")
    if parts:
        new_rows = new_rows.hint("rebalance", *parts)
    writer = new_rows.write.mode("append")
    if parts:
        writer = writer.partitionBy(*parts)
    writer.parquet(path)
    return None
