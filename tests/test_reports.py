"""Risk analyses and localized reports: built-in sentences, user writers and job keys."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tickerflow.operators import reports
from tickerflow.plans import report_jobs, signal_jobs

INPUT_SCHEMA = ("raw_link string, form_type string, ticker string, filing_day date, trade_day date, "
                "dp_percentage double, short_spike boolean, shelf_use boolean, insider_net_30d double, "
                "net_selling boolean, n_flags int, risk_level string, risk_terms array<string>, raw_text string")


@pytest.fixture(scope="module")
def inputs(spark):
    rows = [
        # spike, shelf use, fractional net selling and two terms
        ("a", "424B5", "ABCDE", dt.date(2024, 3, 5), dt.date(2024, 3, 4), 61.5, True, True, -0.5, True, 3, "high",
         ["going concern (2)", "impairment (1)"], "text"),
        # no trading day before the filing, no insider trading, no terms
        ("b", "8-K", "UNKNOWN", dt.date(2024, 1, 2), None, None, False, False, 0.0, False, 0, "low", [], None),
        # ordinary short day and net buying with thousands
        ("c", "S-3", "XQNB", dt.date(2024, 6, 30), dt.date(2024, 6, 28), 12.0, False, False, 1234.25, False, 0,
         "low", [], ""),
    ]
    return spark.createDataFrame(rows, INPUT_SCHEMA)


def _texts(df, column):
    return {r["raw_link"]: r[column] for r in df.collect()}


def test_english_sentences(inputs):
    got = _texts(inputs.select("raw_link", reports.builtin_text("en").alias("t")), "t")
    assert got["a"] == ("424B5 filing of ABCDE, first seen on 2024-03-05. Short share 61.50% on 2024-03-04, a spike "
                        "against the preceding trading days. Takedown under an earlier shelf registration. Net "
                        "insider selling of 0.5 shares in the 30 days before. Risk terms in the text: going concern "
                        "(2), impairment (1). 3 of 3 risk flags raised.")
    assert got["b"] == ("8-K filing of UNKNOWN, first seen on 2024-01-02. No short-volume day in the week before the "
                        "filing. No net insider trading in the 30 days before. 0 of 3 risk flags raised.")
    assert got["c"] == ("S-3 filing of XQNB, first seen on 2024-06-30. Short share 12.00% on 2024-06-28. Net insider "
                        "buying of 1,234.25 shares in the 30 days before. 0 of 3 risk flags raised.")


def test_localized_sentences(inputs):
    pairs = inputs.select("raw_link", F.explode(F.array(F.lit("ko"), F.lit("ja"), F.lit("en"))).alias("locale"))
    out = pairs.join(inputs, "raw_link").select("raw_link", "locale",
                                                reports.localized_text(F.col("locale")).alias("t"))
    got = {(r["raw_link"], r["locale"]): r["t"] for r in out.collect()}
    assert got[("b", "ko")] == ("UNKNOWN 8-K 공시, 2024-01-02 최초 확인. 공시 전 일주일 내 공매도 거래일 없음. "
                                "공시 전 30일간 내부자 순거래 없음. 위험 신호 3개 중 0개.")
    assert got[("c", "ja")] == ("XQNB の S-3 提出書類、2024-06-30 初回確認。 2024-06-28 の空売り比率 12.00%。 "
                                "提出前30日間のインサイダー純購入 1,234.25株。 リスクフラグ 3件中 0件。")
    assert got[("a", "en")].startswith("424B5 filing of ABCDE")
    assert "直前の取引日と比べて急増" in got[("a", "ja")] and "셸프 등록" in got[("a", "ko")]


def test_user_writer_runs_per_batch(inputs):
    def lengths(pdf):
        return [f"{link}:{len(text or '')}" for link, text in zip(pdf["raw_link"], pdf["raw_text"])]

    out = reports.analyses(inputs, lengths)
    expected = {r["raw_link"]: f"{r['raw_link']}:{len(r['raw_text'] or '')}" for r in inputs.collect()}
    assert _texts(out, "analysis") == expected
    assert {r["writer"] for r in out.collect()} == {"lengths"}


def test_user_writer_must_answer_every_row(inputs):
    with pytest.raises(Exception, match="writer returned"):
        reports.analyses(inputs, lambda pdf: ["one too many"] * (len(pdf) + 1)).collect()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_jobs_cover_the_pending_pairs(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    pending = signal_jobs.pending_reports(spark, path)
    pairs = {(r["raw_link"], r["locale"]) for r in pending.collect()}

    analysis = report_jobs.filing_llm_analysis(spark, path).collect()
    assert len(analysis) == len({link for link, _ in pairs})
    assert {r["raw_link"] for r in analysis} == {link for link, _ in pairs}
    assert all(r["analysis"] for r in analysis)

    risk = {r["raw_link"]: r["n_flags"] for r in signal_jobs.risk_signals(spark, path).collect()}
    for r in analysis:
        assert r["n_flags"] == risk.get(r["raw_link"], 0)
        assert r["risk_level"] == ("high" if r["n_flags"] >= 2 else "elevated" if r["n_flags"] == 1 else "low")

    localized = report_jobs.report_translation(spark, path).collect()
    assert len(localized) == len(pairs)
    assert {(r["raw_link"], r["locale"]) for r in localized} == pairs
    marks = {"ko": "공시", "ja": "提出書類"}
    assert all(marks[r["locale"]] in r["report"] for r in localized)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_daily_run_queue_is_the_pending_pairs_with_text_and_signals(spark, data_root, folder):
    from tickerflow.plans import daily_jobs, filing_jobs

    path = os.path.join(data_root, folder)
    queue = daily_jobs.daily_run(spark, path).collect()
    pairs = {(r["raw_link"], r["locale"]) for r in signal_jobs.pending_reports(spark, path).collect()}
    assert len(queue) == len(pairs)
    assert {(r["raw_link"], r["locale"]) for r in queue} == pairs

    texts = {r["raw_link"]: r["raw_text"] for r in filing_jobs.filing_records_view(spark, path).collect()}
    risk = {r["raw_link"]: (r["trade_day"], r["n_flags"]) for r in signal_jobs.risk_signals(spark, path).collect()}
    for r in queue:
        assert r["raw_text"] == texts[r["raw_link"]]
        assert (r["trade_day"], r["n_flags"]) == risk.get(r["raw_link"], (None, None))
