"""Risk analyses and localized reports for filings that still lack a report.

A report is written from one row of inputs per filing: its identity, the risk terms
found in its clean text and its signals (short share on the last trading day before the
filing day, spike, shelf use and the insider net of the 30 days before).  Two kinds of
writer turn the inputs into text:

* the built-in writer: column expressions that state those facts in fixed sentences,
  in English, Korean or Japanese.  It runs in the JVM like any projection.
* a user writer, for example a client of a language model: any picklable callable that
  takes a pandas DataFrame of input rows and returns one string per row.  It runs on the
  executors in Arrow batches (``mapInPandas``).  The jobs write its results once, so a
  model is not called again when the result is read.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tickerflow._shipping import ship_by_value
from tickerflow.functions.values import utc_day
from tickerflow.operators.filings import term_counts

ship_by_value()

Writer = Callable[[pd.DataFrame], Sequence[str]]

REPORT_LOCALES = ("ko", "ja")
BUILTIN_WRITER = "builtin"

INPUT_COLUMNS = ["raw_link", "form_type", "ticker", "filing_day", "trade_day", "dp_percentage", "short_spike",
                 "shelf_use", "insider_net_30d", "net_selling", "n_flags", "risk_level", "risk_terms", "raw_text"]

# Sentences of the built-in writer per language.  {name} stands for a value of the row:
# form_type, ticker, filing_day, trade_day, pct (short share), shares (insider net, no
# sign), terms (risk terms with counts) and n_flags.
PHRASES = {
    "en": {
        "head": "{form_type} filing of {ticker}, first seen on {filing_day}.",
        "short": "Short share {pct}% on {trade_day}.",
        "spike": "Short share {pct}% on {trade_day}, a spike against the preceding trading days.",
        "no_short": "No short-volume day in the week before the filing.",
        "shelf": "Takedown under an earlier shelf registration.",
        "selling": "Net insider selling of {shares} shares in the 30 days before.",
        "buying": "Net insider buying of {shares} shares in the 30 days before.",
        "no_insider": "No net insider trading in the 30 days before.",
        "terms": "Risk terms in the text: {terms}.",
        "flags": "{n_flags} of 3 risk flags raised.",
    },
    "ko": {
        "head": "{ticker} {form_type} 공시, {filing_day} 최초 확인.",
        "short": "{trade_day} 공매도 비중 {pct}%.",
        "spike": "{trade_day} 공매도 비중 {pct}%로 직전 거래일 대비 급증.",
        "no_short": "공시 전 일주일 내 공매도 거래일 없음.",
        "shelf": "기존 일괄신고(셸프 등록)에 따른 발행.",
        "selling": "공시 전 30일간 내부자 순매도 {shares}주.",
        "buying": "공시 전 30일간 내부자 순매수 {shares}주.",
        "no_insider": "공시 전 30일간 내부자 순거래 없음.",
        "terms": "본문의 위험 용어: {terms}.",
        "flags": "위험 신호 3개 중 {n_flags}개.",
    },
    "ja": {
        "head": "{ticker} の {form_type} 提出書類、{filing_day} 初回確認。",
        "short": "{trade_day} の空売り比率 {pct}%。",
        "spike": "{trade_day} の空売り比率 {pct}%、直前の取引日と比べて急増。",
        "no_short": "提出前の1週間に空売りの取引日なし。",
        "shelf": "既存のシェルフ登録に基づく発行。",
        "selling": "提出前30日間のインサイダー純売却 {shares}株。",
        "buying": "提出前30日間のインサイダー純購入 {shares}株。",
        "no_insider": "提出前30日間のインサイダー純取引なし。",
        "terms": "本文中のリスク用語: {terms}。",
        "flags": "リスクフラグ 3件中 {n_flags}件。",
    },
}


def risk_level(n_flags: Column) -> Column:
    """'low' with no flag, 'elevated' with one, 'high' with two or three."""
    n = F.coalesce(n_flags, F.lit(0))
    return F.when(n >= 2, "high").when(n == 1, "elevated").otherwise("low")


def analysis_inputs(pending: DataFrame, records: DataFrame, risk: DataFrame, terms: Sequence[str]) -> DataFrame:
    """One row per filing named by ``pending``: identity, signals, risk terms and text.

    ``pending`` has (raw_link, locale) pairs, ``records`` the filing records and ``risk``
    the risk rows (filings without a usable ticker have none and get empty signals).
    All three are keyed by raw_link, so the joins shuffle on one key.
    """
    links = pending.select("raw_link").distinct()
    filings = (records.join(links, "raw_link", "left_semi")
               .select("raw_link", "form_type", F.coalesce("ticker", F.lit("UNKNOWN")).alias("ticker"),
                       utc_day(F.col("first_poll_ts")).alias("filing_day"), "raw_text"))
    signals = risk.select("raw_link", "trade_day", "dp_percentage", "short_spike", "shelf_use", "insider_net_30d",
                          "net_selling", "n_flags")
    found = F.filter(term_counts(F.coalesce(F.col("raw_text"), F.lit("")), terms), lambda m: m["n"] > 0)
    return (filings.join(signals, "raw_link", "left")
            .select("raw_link", "form_type", "ticker", "filing_day", "trade_day", "dp_percentage",
                    F.coalesce("short_spike", F.lit(False)).alias("short_spike"),
                    F.coalesce("shelf_use", F.lit(False)).alias("shelf_use"),
                    F.coalesce("insider_net_30d", F.lit(0.0)).alias("insider_net_30d"),
                    F.coalesce("net_selling", F.lit(False)).alias("net_selling"),
                    F.coalesce("n_flags", F.lit(0)).alias("n_flags"),
                    risk_level(F.col("n_flags")).alias("risk_level"),
                    F.transform(found, lambda m: F.concat(m["term"], F.lit(" ("), m["n"].cast("string"),
                                                          F.lit(")"))).alias("risk_terms"),
                    "raw_text"))


def _fill(template: str, values: dict[str, Column]) -> Column:
    """The template with each {name} replaced by the column ``values[name]``."""
    parts = re.split(r"\{(\w+)\}", template)
    cols = [values[p] if i % 2 else F.lit(p) for i, p in enumerate(parts) if p or i % 2]
    return F.concat(*cols)


def _plain_amount(x: Column) -> Column:
    """A share amount with thousands separators and at most two decimals, no trailing zeros."""
    two = F.format_number(x, 2)
    return F.regexp_replace(F.regexp_replace(two, r"\.00\z", ""), r"(\.[0-9])0\z", "$1")


def builtin_text(language: str) -> Column:
    """The built-in report of an input row in ``language`` ('en', 'ko' or 'ja')."""
    say = PHRASES[language]
    values = {
        "form_type": F.col("form_type"),
        "ticker": F.col("ticker"),
        "filing_day": F.date_format("filing_day", "yyyy-MM-dd"),
        "trade_day": F.date_format("trade_day", "yyyy-MM-dd"),
        "pct": F.format_string("%.2f", F.col("dp_percentage")),
        "shares": _plain_amount(F.abs(F.col("insider_net_30d"))),
        "terms": F.array_join(F.col("risk_terms"), ", "),
        "n_flags": F.col("n_flags").cast("string"),
    }
    short = (F.when(F.col("trade_day").isNull() | F.col("dp_percentage").isNull(), _fill(say["no_short"], values))
             .when(F.col("short_spike"), _fill(say["spike"], values))
             .otherwise(_fill(say["short"], values)))
    insider = (F.when(F.col("insider_net_30d") < 0, _fill(say["selling"], values))
               .when(F.col("insider_net_30d") > 0, _fill(say["buying"], values))
               .otherwise(_fill(say["no_insider"], values)))
    return F.concat_ws(" ", _fill(say["head"], values), short,
                       F.when(F.col("shelf_use"), _fill(say["shelf"], values)), insider,
                       F.when(F.size("risk_terms") > 0, _fill(say["terms"], values)),
                       _fill(say["flags"], values))


def localized_text(locale: Column) -> Column:
    """The built-in report in the row's ``locale``; English for any other locale."""
    out = builtin_text("en")
    for lang in REPORT_LOCALES:
        out = F.when(locale == lang, builtin_text(lang)).otherwise(out)
    return out


def writer_name(writer) -> str:
    return getattr(writer, "__name__", type(writer).__name__)


def apply_writer(rows: DataFrame, writer: Writer, column: str) -> DataFrame:
    """Add ``column`` filled by ``writer`` on the executors, one Arrow batch at a time.

    The writer sees every column of ``rows`` and must return one string per row.
    """
    schema = StructType(rows.schema.fields + [StructField(column, StringType())])

    def run(batches):
        for pdf in batches:
            texts = list(writer(pdf))
            if len(texts) != len(pdf):
                raise ValueError(f"writer returned {len(texts)} texts for {len(pdf)} rows")
            yield pdf.assign(**{column: pd.Series(texts, index=pdf.index, dtype=object)})

    return rows.mapInPandas(run, schema)


def analyses(inputs: DataFrame, writer: Writer | None = None) -> DataFrame:
    """One analysis per filing: the built-in English text, or ``writer``'s text."""
    keep = ["raw_link", "form_type", "ticker", "filing_day", "n_flags", "risk_level", "risk_terms"]
    if writer is None:
        return inputs.select(*keep, builtin_text("en").alias("analysis"), F.lit(BUILTIN_WRITER).alias("writer"))
    written = apply_writer(inputs, writer, "analysis")
    return written.select(*keep, "analysis", F.lit(writer_name(writer)).alias("writer"))


def localized_reports(pairs: DataFrame, inputs: DataFrame, translator: Writer | None = None) -> DataFrame:
    """One report per pending (raw_link, locale) pair.

    Without ``translator`` the built-in writer renders the report directly in the pair's
    locale.  With one, the translator receives the English built-in report in column
    ``analysis`` next to ``locale`` and returns the localized text.
    """
    rows = pairs.select("raw_link", "locale").join(inputs.drop("raw_text"), "raw_link")
    keep = ["raw_link", "locale", "form_type", "ticker", "filing_day", "risk_level"]
    if translator is None:
        return rows.select(*keep, localized_text(F.col("locale")).alias("report"),
                           F.lit(BUILTIN_WRITER).alias("writer"))
    english = rows.withColumn("analysis", builtin_text("en"))
    written = apply_writer(english, translator, "report")
    return written.select(*keep, "report", F.lit(writer_name(translator)).alias("writer"))
