"""Each query that has a DuckDB reference SQL file must give the same rows as it."""

from __future__ import annotations

import os
from pathlib import Path

import duckdb
import pytest

from tests.compare import diff, rows_of_duckdb, rows_of_spark
from tickerflow.plans import filing_jobs, news_jobs, short_volume_jobs
from tickerflow.sources.tables import TABLE_SCHEMAS, table_path

SQL_DIR = Path(__file__).resolve().parent.parent / "tickerflow" / "plans" / "sql"
MODULES = [short_volume_jobs, news_jobs, filing_jobs]
FOLDERS = ["sf0.001", "odd", "sf0.01"]


def _job(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise LookupError(name)


def _duckdb_over(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLE_SCHEMAS:
        p = table_path(folder, t)
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(p.stem for p in SQL_DIR.glob("*.sql")))
def test_matches_reference_sql(spark, data_root, folder, name):
    path = os.path.join(data_root, folder)
    got = rows_of_spark(_job(name)(spark, path))
    want = rows_of_duckdb(_duckdb_over(path), (SQL_DIR / f"{name}.sql").read_text())
    assert got == want, diff(got, want)
