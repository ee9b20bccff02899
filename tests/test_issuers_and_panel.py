"""Issuers, new disclosures, the daily panel and the spike forecast against plain Python."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import defaultdict

import pytest
from tickerflow.operators import day_panel
from tickerflow.plans import panel_jobs
from tickerflow.plans.staging import stage


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "odd")


def _usable(ticker):
    ticker = ticker.strip().upper()
    return None if ticker in ("", "UNKNOWN") else ticker


def test_panel_shuffles_the_volume_once_and_keeps_odd_rows(spark):
    day = lambda ticker, d, short, total: (ticker, dt.date(2024, 3, d), short, total, None)
    days = stage(spark, spark.createDataFrame(
        [*(day("A", d, 1, 10) for d in range(1, 6)), day("A", 6, 9, 10), day("A", 7, 0, 0), day("B", 1, None, None), day("", 1, 1, 2),
         day(None, 1, 1, 2)],
        "ticker string, trade_day date, short_volume bigint, darkpool_volume bigint, dp_percentage double"), "days")
    events = spark.createDataFrame([("A", dt.date(2024, 3, 6), 1, -5.0, 0), ("A", dt.date(2024, 3, 7), 1, 1.0, 1), (None, dt.date(2024, 2, 9), 1, 1.0, 1)],
                                   "ticker string, day date, n_filings bigint, insider_net double, n_stories bigint")
    panel = day_panel.day_panel(days, events)
    plan = panel._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    got = {(r.ticker, r.trade_day.day): (r.pooled_share, r.is_spike, r.n_filings, r.insider_net, r.n_stories, r.next_spike)
           for r in panel.collect()}
    assert got == {**{("A", d): (0.1, False, 0, 0.0, 0, d == 5) for d in range(1, 6)}, ("A", 6): (14 / 60, True, 0, 0.0, 0, False),
                   ("A", 7): (14 / 60, False, 1, -5.0, 0, None), ("B", 1): (None, False, 0, 0.0, 0, None),
                   ("", 1): (0.5, False, 0, 0.0, 0, None)}


def _panel(spark, rows):
    return spark.createDataFrame(rows, "ticker string, trade_day string, dp_percentage double, pooled_share double, "
                                       "is_spike boolean, n_filings long, insider_net double, n_stories long, next_spike boolean")


def test_forecast_beats_the_usual_share(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    chance = {(r.ticker, r.trade_day): r.probability for r in panel_jobs.spike_forecast(spark, folder).collect()}
    panel = panel_jobs.ticker_day_panel(spark, folder).collect()
    start, after = dt.date.fromisoformat(panel_jobs.FORECAST_START), {}
    days = defaultdict(list)
    for r in panel:
        days[r.ticker].append(r.trade_day)
    for ticker, all_days in days.items():
        after.update({(ticker, a): b for a, b in zip(sorted(all_days), sorted(all_days)[1:])})
    learned = [r.next_spike for r in panel if after.get((r.ticker, r.trade_day), start) < start]
    asked = [r for r in panel if r.trade_day >= start]
    assert set(chance) == {(r.ticker, r.trade_day) for r in asked}
    usual = sum(learned) / len(learned)
    loss = lambda p, spike: -math.log(p if spike else 1 - p)
    known = [(chance[r.ticker, r.trade_day], r.next_spike) for r in asked if r.next_spike is not None]
    assert sum(loss(*k) for k in known) <= 1.05 * sum(loss(usual, spike) for _, spike in known)


def test_forecast_of_odd_panels(spark):
    odd = [("A", "2024-01-02", None, None, False, 0, float("inf"), 0, None), ("B", "2024-01-02", 5.0, 0.1, True, 3, float("nan"), 2, None)]
    calm = [("A", f"2024-01-{d:02}", 50.0, 0.5, False, 0, -float("inf"), 0, False) for d in range(1, 9)]
    for learned in ([], calm, [*calm, ("A", "2024-01-09", 90.0, 0.5, True, 1, 5.0, 1, True)]):
        model = day_panel.fit_spike_model(_panel(spark, learned))
        rated = [r.probability for r in day_panel.spike_probability(_panel(spark, odd), model).collect()]
        assert len(rated) == 2 and all(0 < p < 1 for p in rated)
