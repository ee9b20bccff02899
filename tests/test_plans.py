"""Plan shapes that matter at scale: pushed filters, no broadcast bodies."""

from __future__ import annotations

import os

from tickerflow.operators import short_volume as sv
from tickerflow.plans import filing_jobs
from tickerflow.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_file_filter_still_reaches_the_scan(spark, data_root):
    lines = read_table(spark, os.path.join(data_root, "sf0.001"), "short_volume_lines")
    plan = _plan(sv.daily_rows(sv.select_files(lines, ["20240105"])))
    scans = [ln for ln in plan.splitlines() if "FileScan parquet" in ln]
    assert scans and all("EqualTo(file_date,20240105)" in ln for ln in scans)


def _nodes(node):
    """Physical plan nodes, looking inside adaptive plans."""
    if node.nodeName().startswith("AdaptiveSparkPlan"):
        node = node.inputPlan()
    yield node
    children = node.children()
    for i in range(children.size()):
        yield from _nodes(children.apply(i))


def _output_names(node) -> set[str]:
    out = node.output()
    return {out.apply(i).name() for i in range(out.size())}


def test_submission_bodies_are_joined_by_sort_merge(spark, data_root):
    df = filing_jobs.filing_text(spark, os.path.join(data_root, "sf0.001"))
    nodes = list(_nodes(df._jdf.queryExecution().executedPlan()))
    names = [n.nodeName() for n in nodes]
    assert "SortMergeJoin" in names
    broadcast_sides = [n.buildPlan() for n in nodes if n.nodeName() == "BroadcastHashJoin"]
    assert all("content" not in _output_names(side) for side in broadcast_sides)


def test_risk_records_are_staged_without_text(spark, data_root, monkeypatch):
    from tickerflow.plans import signal_jobs
    staged = {}
    real = signal_jobs.stage
    monkeypatch.setattr(signal_jobs, "stage", lambda s, df, name: staged.setdefault(name, df) and real(s, df, name))
    for job in (signal_jobs.risk_signals, signal_jobs.ticker_activity_summary):
        job(spark, os.path.join(data_root, "sf0.001"))
    for name in ("risk_records", "activity_records"):
        plan = _plan(staged[name])
        assert "ArrowEvalPython" not in plan and "raw_text" not in plan.splitlines()[1]
