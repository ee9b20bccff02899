"""A store of filings and short volume that is kept between load runs.

Every run adds the records whose key the store lacks and never changes a stored row:

    filings/run=<n>/filing_day=<day>            new filing records
    short_volume/run=<n>/trading_date=<day>     new short-volume rows
    filing_keys/                                links of all stored filings, in few files
    log/run=<n>                                 rows added and stored, per table

The log entry is written last and makes the run count.  A run that was cut short leaves
none; it is done again under its number and replaces what it had written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerflow.operators.incremental import only_touched, read_if_exists
from tickerflow.operators.key_store import KeyStore
from tickerflow.plans.staging import stage

FILING_SCHEMA = ("raw_link string, filing_title string, form_type string, first_poll_ts timestamp, ticker string, "
                 "transaction_date string, shares_traded double, transaction_type string, raw_text string, filing_day date")
VOLUME_SCHEMA = ("trading_date string, ticker string, trade_day date, short_volume bigint, darkpool_volume bigint, "
                 "dp_percentage double, file_date string")
LOG_SCHEMA = "run int, table_name string, n_added bigint, n_stored bigint"


class LoadStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self.keys = KeyStore(spark, f"{root}/filing_keys", "key string")

    def log(self) -> DataFrame:
        """One row per finished run and table."""
        found = read_if_exists(self.spark, f"{self.root}/log", LOG_SCHEMA)
        return self.spark.createDataFrame([], LOG_SCHEMA) if found is None else found

    def _stored(self, table: str, schema: str, runs: int) -> DataFrame:
        """Rows of the first ``runs`` runs, without what a cut-short run left."""
        if not runs:
            return self.spark.createDataFrame([], schema)
        found = self.spark.read.schema(f"{schema}, run int").parquet(f"{self.root}/{table}")
        return found.where(F.col("run") <= runs).drop("run")

    def filings(self) -> DataFrame:
        return self._stored("filings", FILING_SCHEMA, self.finished_runs())

    def short_volume(self) -> DataFrame:
        return self._stored("short_volume", VOLUME_SCHEMA, self.finished_runs())

    def finished_runs(self) -> int:
        return self.log().agg(F.max("run")).first()[0] or 0

    def unstored(self, filings: DataFrame) -> DataFrame:
        """The filings whose link no finished run has stored, so that only their submissions need reading."""
        return filings.join(self.keys.known(self.finished_runs() + 1), filings["raw_link"] == F.col("key"), "left_anti")

    def load(self, filings: DataFrame, volume: DataFrame) -> int:
        """Add filing records (with ``filing_day``) and short-volume rows as one run; return its number.

        Both hold one row per key.  For short volume the day is part of the key, so only the
        days of the batch are read; for filings only the table of stored links.  The first run,
        often the whole history, has nothing to compare with and writes its volume directly.
        """
        before = self.finished_runs()
        run = before + 1
        if before:
            volume = stage(self.spark, volume, "load_volume")
            stored = only_touched(self._stored("short_volume", VOLUME_SCHEMA, before), volume, "trading_date")
            volume = volume.join(stored.select("trading_date", "ticker"), ["trading_date", "ticker"], "left_anti")
        new = {
            "filings": (filings.join(self.keys.known(run), filings["raw_link"] == F.col("key"), "left_anti"), "filing_day"),
            "short_volume": (volume, "trading_date"),
        }
        n_stored = {r["table_name"]: r["n_stored"] for r in self.log().where(F.col("run") == before).collect()}
        entries = []
        for table, (rows, day) in new.items():
            path = f"{self.root}/{table}/run={run}"
            rows.hint("rebalance", day).write.mode("overwrite").partitionBy(day).parquet(path)
            written = read_if_exists(self.spark, path, rows.schema)
            n_added = 0 if written is None else written.count()
            entries.append((run, table, n_added, n_stored.get(table, 0) + n_added))
            if table == "filings":
                self.keys.add(run, written.select(F.col("raw_link").alias("key")))
        log = self.spark.createDataFrame(entries, LOG_SCHEMA).drop("run")
        log.coalesce(1).write.mode("overwrite").parquet(f"{self.root}/log/run={run}")
        return run
