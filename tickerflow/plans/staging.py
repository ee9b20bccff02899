"""Writing an intermediate result once and reading it back.

Jobs that use one costly result several times (for example the parsed filing records in
the risk signals) stage it as a Parquet table in the shared storage folder.  The table
cuts the lineage, so a lost executor does not re-run the parsing, and each later use
reads only the columns it needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerflow.session import fresh_path


def stage(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    path = fresh_path(spark, f"stage_{name}")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def write_partitioned(df: DataFrame, path: str, column: str) -> None:
    """Write ``df`` partitioned by ``column`` with few files per partition.

    The rebalance hint lets adaptive execution group rows by the partition value and
    split a value that holds too many rows, so one busy day neither makes one huge task
    nor scatters small files over every task.
    """
    df.hint("rebalance", column).write.partitionBy(column).parquet(path)
