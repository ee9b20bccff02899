"""Stored loads, messages, approximate answers, unseen entries and ticker groups."""

from __future__ import annotations

import json
import os
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F
from tests.compare import _norm, diff
from tickerflow.plans import delivery_jobs, filing_jobs, news_jobs, short_volume_jobs

FOLDERS = ["sf0.001", "odd"]


def _rows(df):
    return Counter(tuple(_norm(x) for x in r) for r in df.collect())


@pytest.mark.parametrize("folder", FOLDERS)
def test_filing_load_is_the_records_once(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    stored = filing_jobs.filing_load(spark, path)
    want = filing_jobs.filing_records_view(spark, path).withColumn("filing_day", F.to_date("first_poll_ts"))
    assert _rows(stored) == _rows(want.select(*stored.columns))


@pytest.mark.parametrize("folder", FOLDERS)
def test_short_volume_load_is_first_arrivals_once(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    stored = short_volume_jobs.short_volume_load(spark, path)
    assert _rows(stored) == _rows(short_volume_jobs.load_view(spark, path).select(*stored.columns))


@pytest.mark.parametrize("folder", FOLDERS)
def test_outbox_payloads_carry_the_records(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    msgs = {(r.endpoint, r.key): json.loads(r.payload) for r in delivery_jobs.outbox_messages(spark, path).collect()}
    for r in filing_jobs.filing_records_view(spark, path).collect():
        body = msgs[("sec-filing", r.raw_link)]
        want = {k: v for k, v in r.asDict().items() if v is not None and k != "first_poll_ts"}
        assert body == want
    for r in news_jobs.records_view(spark, path).collect():
        body = msgs[("live-news", r.story_id)]
        assert body["ticker"] == r.ticker and body["all_tickers"] == r.all_tickers
        assert body["published_at"] == r.published_at and body["source"] == "TickerTick"
    batches = short_volume_jobs.short_volume_batches(spark, path).collect()
    for b in batches:
        assert len(msgs[("finra-batch", b.date)]["records"]) == b.n_records


@pytest.mark.parametrize("folder", FOLDERS)
def test_approximate_distinct_tickers_within_tolerance(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    approx = {r.day: (r.approx_tickers, r.n_stories) for r in news_jobs.news_distinct_tickers_approx(spark, path).collect()}
    recs = news_jobs.records_view(spark, path).where(F.col("published_at") > 0)
    exact = (recs.withColumn("day", F.to_date(F.timestamp_millis("published_at")))
             .select("day", "story_id", F.explode_outer(F.array_distinct("all_tickers")).alias("t"))
             .groupBy("day").agg(F.count_distinct(F.when(F.col("t") != "", F.col("t"))).alias("n"),
                                 F.count_distinct("story_id").alias("s")).collect())
    assert set(approx) == {r.day for r in exact}
    for r in exact:
        got, stories = approx[r.day]
        assert stories == r.s
        assert abs(got - r.n) <= max(1 if r.n < 20 else 0, 0.05 * r.n)


@pytest.mark.parametrize("folder", FOLDERS)
def test_approximate_quantiles_within_one_percent_of_rank(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    got = {r.trade_day: r for r in short_volume_jobs.short_share_quantiles_approx(spark, path).collect()}
    values = {}
    for r in short_volume_jobs.load_view(spark, path).where("trade_day IS NOT NULL AND darkpool_volume > 0").collect():
        values.setdefault(r.trade_day, []).append(r.dp_percentage)
    assert set(got) == set(values)
    for day, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[day].n_rows == n
        slack = max(1, int(0.01 * n))
        for q, v in ((0.5, got[day].p50), (0.9, got[day].p90)):
            target = max(0, min(n - 1, int(q * n + 0.9999999) - 1))
            lo, hi = max(0, target - slack), min(n - 1, target + slack)
            assert v in vals[lo:hi + 1]


@pytest.mark.parametrize("folder", FOLDERS)
def test_comention_groups_match_union_find(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in news_jobs.records_view(spark, path).collect():
        ts = sorted({t for t in r.all_tickers if t != ""})
        for t in ts:
            parent.setdefault(t, t)
        for t in ts[1:]:
            a, b = find(ts[0]), find(t)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = Counter(find(t) for t in parent)
    want = Counter((t, find(t), groups[find(t)]) for t in parent)
    got = _rows(news_jobs.ticker_comention_groups(spark, path))
    assert got == want, diff(got, want)
