"""Alerts use only what had landed at a filing's first sighting, and stored keys expire."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from tickerflow.operators import short_volume as sv
from tickerflow.operators.signals import context_as_known, risk_as_known
from tickerflow.plans import filing_jobs, short_volume_jobs
from tickerflow.plans.signal_jobs import risk_view
from tickerflow.plans.staging import stage
from tickerflow.session import fresh_path
from tickerflow.streaming import alerts, news

RECORDS = ("raw_link string, form_type string, first_poll_ts timestamp, ticker string, transaction_date string, "
           "shares_traded double, transaction_type string")


def _rows(df):
    return {r.raw_link: (r.trade_day, r.dp_percentage, r.short_spike, r.shelf_use, round(r.insider_net_30d, 6), r.n_flags)
            for r in df.collect()}


def test_equals_the_risk_of_the_tables_as_they_were(spark, data_root):
    folder = os.path.join(data_root, "odd")
    records = stage(spark, filing_jobs.filing_records_view(spark, folder).drop("raw_text"), "known_records")
    daily = stage(spark, short_volume_jobs.daily_rows_view(spark, folder), "known_daily")
    got = _rows(risk_as_known(records, records, sv.ticker_days(daily)))
    flagged = [r.first_poll_ts for r in records.orderBy("first_poll_ts").collect() if got.get(r.raw_link, (0,))[-1]]
    for moment in flagged[::len(flagged) // 5]:
        day = moment.strftime("%Y%m%d")
        then = records.where(F.col("first_poll_ts") <= F.lit(moment))
        days = sv.ticker_days(daily.where(F.col("file_date") < day))
        links = [r.raw_link for r in records.where(F.col("first_poll_ts") == F.lit(moment)).collect()]
        want = _rows(risk_view(then, days).where(F.col("raw_link").isin(links)))
        assert want == {k: got[k] for k in want} and want


def test_corrections_and_trades_that_came_later_do_not_count(spark):
    at = lambda d, h=12: dt.datetime(2024, 3, d, h)
    filing = lambda link, form, ts, tx=None, n=None, kind=None: (link, form, ts, "AAA", tx, n, kind)
    records = spark.createDataFrame(
        [filing("seen", "8-K", at(20)), filing("later", "8-K", at(22)), filing("sale", "4", at(21), "2024-03-10", 50.0, "Sell")],
        RECORDS)
    day = lambda d, short, came: ("AAA", dt.date(2024, 3, d), short, 100, float(short), f"202403{came:02d}")
    # The 19th is a spike only for those who don't know the high days that were corrected in on the 21st.
    days = spark.createDataFrame([*(day(d, 10, d) for d in range(1, 7)), *(day(d, 90, 21) for d in range(7, 12)), day(19, 20, 19)],
                                 alerts.DAYS_SCHEMA)
    got = {r.raw_link: (r.trade_day.day, r.short_spike, r.insider_net_30d) for r in risk_as_known(records, records, days).collect()}
    assert got == {"seen": (19, True, 0.0), "sale": (19, True, -50.0), "later": (19, False, -50.0)}


def test_odd_tickers_and_volumes_and_shelves_of_the_same_day(spark):
    at = lambda d: dt.datetime(2024, 3, d, 12)
    filing = lambda link, form, day, ticker: (link, form, at(day), ticker, None, None, None)
    records = spark.createDataFrame(
        [filing("shelf", "S-3", 5, "aaa "), filing("use", "424B5", 6, "AAA"), filing("first use", "424B5", 5, "AAA"),
         filing("no volume", "424B5", 6, "BBB"), filing("null volume", "8-K", 6, "CCC"), filing("null", "8-K", 6, None),
         filing("empty", "424B5", 6, " "), filing("unknown", "8-K", 6, "unknown")], RECORDS)
    day = lambda ticker, d, short, total: (ticker, dt.date(2024, 3, d), short, total, None, f"202403{d:02d}")
    days = spark.createDataFrame([day("AAA", 4, 1, 2), day("AAA", 5, 1, 2), day("CCC", 5, None, None), day(None, 5, 1, 2)],
                                 alerts.DAYS_SCHEMA)
    got = {r.raw_link: (r.trade_day and r.trade_day.day, r.short_spike, r.shelf_use, r.n_flags)
           for r in risk_as_known(records, records, days).collect()}
    assert got == {"shelf": (4, False, False, 0), "use": (5, False, True, 1), "first use": (4, False, False, 0),
                   "no volume": (None, False, False, 0), "null volume": (5, False, False, 0)}


def test_a_stored_context_leaves_one_read_of_the_volume_history(spark):
    at = dt.datetime(2024, 3, 5)
    records = stage(spark, spark.createDataFrame([("a", "8-K", at, "AAA", None, None, None)], RECORDS), "records")
    days = stage(spark, spark.createDataFrame([("AAA", dt.date(2024, 3, 4), 1, 2, 50.0, "20240304")], alerts.DAYS_SCHEMA), "days")
    context = stage(spark, context_as_known(records, days), "context")
    plan = risk_as_known(records, records, days, context)._jdf.queryExecution().optimizedPlan().toString()
    assert sum("Relation" in line and "file_date" in line for line in plan.splitlines()) == 1


def test_batches_and_replays_change_no_alert(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    days, submissions = fresh_path(spark, "days"), os.path.join(folder, "submissions.parquet")
    sv.ticker_days(short_volume_jobs.daily_rows_view(spark, folder)).write.parquet(days)
    feed = spark.read.parquet(os.path.join(folder, "filing_feed.parquet"))
    once, parts = fresh_path(spark, "alerts"), fresh_path(spark, "alerts")
    alerts.process_batch(spark, feed, 0, submissions, days, once)
    half = F.col("poll_ts") < F.lit(dt.datetime(2024, 4, 1))
    for batch, part in ((0, half), (1, ~half), (1, ~half)):
        alerts.process_batch(spark, feed.where(part), batch, submissions, days, parts)
    assert _rows(alerts.alerts(spark, once)) == _rows(alerts.alerts(spark, parts)) != {}


def test_forgotten_stories_are_new_again_and_leave_the_storage(spark):
    week, state = dt.timedelta(days=7), fresh_path(spark, "news")
    body = lambda *ids: '{"stories": [' + ",".join(f'{{"id": "{i}"}}' for i in ids) + "]}"
    start = dt.datetime(2024, 1, 1)
    polls = [(0, "a", "b"), (6, "a"), (13, "a"), (21, "a", "c"), (22,), *((30 + i, f"d{i}") for i in range(18))]
    for batch, (day, *ids) in enumerate(polls):
        poll = spark.createDataFrame([(start + dt.timedelta(days=day), body(*ids) if ids else None)], "poll_ts timestamp, body string")
        for _ in range(2 if batch in (3, 7) else 1):
            news.process_batch(spark, poll, batch, None, state, week)
    sent = sorted((r.story_id, r.first_poll_ts.timetuple().tm_yday - 1) for r in news.stream_records(spark, state).collect())
    assert sent == sorted([("a", 0), ("a", 21), ("b", 0), ("c", 21), *((f"d{i}", 30 + i) for i in range(18))])
    kept = {r.key for r in news.remembered_stories(spark, state, week).collect()}
    assert kept == {f"d{i}" for i in range(10, 18)}
    stored = {r.key for r in spark.read.option("recursiveFileLookup", "true").parquet(f"{state}/seen").collect()}
    assert not stored & {"a", "b", "c"}
