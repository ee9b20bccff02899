"""Event study, insider clusters, coverage gaps, value history and the load store against plain Python."""

from __future__ import annotations

import datetime as dt
import json
import os
import re
from collections import defaultdict

import pytest
from tickerflow.operators import short_volume as sops
from tickerflow.plans import daily_jobs, filing_jobs, load_store, short_volume_jobs
from tickerflow.plans.load_store import LoadStore
from tickerflow.plans.staging import stage
from tickerflow.session import fresh_path


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="module")
def daily(spark, folder):
    return [r.asDict() for r in short_volume_jobs.daily_rows_view(spark, folder).collect()]


def _day(text):
    try:
        return dt.date.fromisoformat(text) if re.fullmatch("[0-9]{4}-[0-9]{2}-[0-9]{2}", text or "") else None
    except ValueError:
        return None


def test_value_history(spark, folder, daily):
    stated, versions = {}, defaultdict(list)
    for r in sorted(daily, key=lambda r: (r["file_date"], r["line_no"])):
        stated.setdefault((r["trading_date"], r["ticker"], r["file_date"]), (r["short_volume"], r["darkpool_volume"]))
    for (day, ticker, file_date), value in stated.items():
        known = versions[day, ticker]
        if not known or known[-1][1] != value:
            known.append((file_date, value))
    table = short_volume_jobs.short_volume_history(spark, folder)
    got = defaultdict(dict)
    for r in table.collect():
        got[r.trading_date, r.ticker][r.version] = (r.known_from, (r.short_volume, r.darkpool_volume), r.known_to)
    ends = lambda known: [k[0] for k in known[1:]] + [None]
    assert got == {key: {i: (*v, end) for i, (v, end) in enumerate(zip(known, ends(known)), 1)}
                   for key, known in versions.items()}
    for day in ("20231013", "20240201"):
        known = {k[:2] for k in stated if k[2] <= day}
        found = sops.versions_as_of(table, day).select("trading_date", "ticker").collect()
        assert len(found) == len(known) and set(map(tuple, found)) == known


def test_files_loaded_again_or_late_change_no_history(spark):
    lines = spark.createDataFrame(
        [(f, i, x) for f, v in (("20240103", 1), ("20240104", 1), ("20240105", 2), ("20240108", 1))
         for i, x in enumerate(["header", f"20240103|AAA|{v}|0|10|Q", f"20240103|AAA|9|0|10|Q"])],
        "file_date string, line_no int, line string")
    table = fresh_path(spark, "statements")
    for part in ("file_date >= '20240105'", "file_date < '20240105'", "true"):
        short_volume_jobs.load_statements(spark, lines.where(part), table)
    stated = spark.read.schema(short_volume_jobs.STATEMENT_SCHEMA).parquet(table)
    assert stated.count() == 4
    assert [(r.version, r.short_volume, r.known_from, r.known_to) for r in sops.value_versions(stated).orderBy("version").collect()] == [
        (1, 1, "20240103", "20240105"), (2, 2, "20240105", "20240108"), (3, 1, "20240108", None)]


def test_load_runs_keep_one_store(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    store = LoadStore(spark, fresh_path(spark, "store"))
    for last_day in daily_jobs.LOAD_DAYS:
        daily_jobs.load_until(spark, folder, store, last_day)
    log = {(r.run, r.table_name): (r.n_added, r.n_stored) for r in store.log().collect()}
    rows = lambda df: sorted(map(str, df.collect()))
    for table in ("filings", "short_volume"):
        assert log[3, table] == (0, log[2, table][1])
        assert [log[r, table][1] for r in (1, 2, 3, 4)] == [sum(log[i, table][0] for i in range(1, r + 1)) for r in (1, 2, 3, 4)]
    assert 0 < log[2, "short_volume"][0] < log[1, "short_volume"][0]
    filings = filing_jobs.filing_load(spark, folder)
    assert rows(store.filings().select(filings.columns)) == rows(filings)
    volume = short_volume_jobs.short_volume_load(spark, folder)
    assert rows(store.short_volume().select(volume.columns)) == rows(volume)


def test_stored_filings_are_not_parsed_again(spark, data_root, monkeypatch):
    folder, parsed = os.path.join(data_root, "sf0.001"), []
    resolve = daily_jobs.filings.resolve_filings

    def counted(filings, submissions):
        parsed.append({r.raw_link for r in filings.select("raw_link").collect()})
        return resolve(filings, submissions)

    monkeypatch.setattr(daily_jobs.filings, "resolve_filings", counted)
    store = LoadStore(spark, fresh_path(spark, "store"))
    for _ in range(2):
        daily_jobs.load_until(spark, folder, store, None)
    stored = {r.raw_link for r in store.filings().collect()}
    assert stored and parsed[1] == parsed[0] - stored


def test_an_append_reads_only_the_days_it_touches(spark):
    day = lambda d, t: (d, t, dt.date.fromisoformat(d), 1, 2, 50.0, d.replace("-", ""))
    schema = "trading_date string, ticker string, trade_day date, short_volume long, darkpool_volume long, dp_percentage double, file_date string"
    no_filings = spark.createDataFrame([], "raw_link string, filing_day date")
    store = LoadStore(spark, fresh_path(spark, "store"))
    store.load(no_filings, spark.createDataFrame([day("2024-01-02", "A"), day("2024-01-03", "A")], schema))
    # A broken file in an untouched day would end the run if it was read.
    broken = f"{store.root}/short_volume/run=1/trading_date=2024-01-02/part-broken.parquet".removeprefix("file:")
    with open(broken, "w") as f:
        f.write("not a table")
    store.load(no_filings, spark.createDataFrame([day("2024-01-03", "A"), day("2024-01-03", "B")], schema))
    assert [r.n_added for r in store.log().where("table_name = 'short_volume'").orderBy("run").collect()] == [2, 1]


def test_only_later_loads_compare_and_stage_the_volume(spark, monkeypatch):
    staged = []
    monkeypatch.setattr(load_store, "stage", lambda session, df, name: staged.append(name) or stage(session, df, name))
    row = lambda d, t: (d, t, None, None, 2, None, None)
    schema = "trading_date string, ticker string, trade_day date, short_volume long, darkpool_volume long, dp_percentage double, file_date string"
    no_filings = spark.createDataFrame([], "raw_link string, filing_day date")
    store = LoadStore(spark, fresh_path(spark, "store"))
    store.load(no_filings, spark.createDataFrame([row("--", ""), row("2024-01-03", "A")], schema))
    assert staged == []
    store.load(no_filings, spark.createDataFrame([row("--", ""), row("2024-01-03", "B")], schema))
    assert staged == ["load_volume"]
    log = store.log().where("table_name = 'short_volume'").orderBy("run").collect()
    assert [(r.n_added, r.n_stored) for r in log] == [(2, 2), (1, 3)]
