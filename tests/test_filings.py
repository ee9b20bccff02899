"""The Spark filing job against a plain-Python version over the same raw tables."""

from __future__ import annotations

import html
import os
from html.entities import html5

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.compare import _norm, diff
from tickerflow.functions.html import unescape_entities
from tickerflow.operators import filings as ops
from collections import Counter

FOLDERS = ["sf0.001", "odd", "sf0.01"]


def _counter(rows):
    return Counter(tuple(_norm(x) for x in r) for r in rows)


def test_bodies_reach_python_in_small_batches(spark, monkeypatch):
    """The decoding step is replaced by one that tells how much text came with its batch.  The filings are made up."""
    size_of_batch = F.pandas_udf(lambda texts: pd.Series([str(texts.str.len().sum())] * len(texts)), "string")
    monkeypatch.setattr(ops, "unescape_entities", size_of_batch)
    content = F.concat(F.lit("<DOCUMENT>\n<TYPE>8-K\n<TEXT>\n"), F.repeat(F.lit("word &amp; "), 2_000), F.lit("</TEXT></DOCUMENT>"))
    filings = spark.range(0, 400, 1, 1).select(F.lit("8-K").alias("poll_form"), content.alias("content"))
    sizes = [int(r.raw_text) for r in ops.clean_text_columns(filings).select("raw_text").collect()]
    assert len(sizes) == 400 and max(sizes) < 5_000_000


def test_texts_are_cleaned_without_python_workers(spark):
    filings = spark.range(1).select(F.lit("8-K").alias("poll_form"), F.col("id").cast("string").alias("content"))
    plan = ops.clean_text_columns(filings).select("raw_text")._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan


def test_character_references_are_decoded_as_python_does(spark):
    """Every name, whole and cut short, numbers around each border, and made-up broken references."""
    numbers = [*range(170), 0x2019, 0xD7FF, 0xD800, 0xDFFF, 0xE000, 0xFDCF, 0xFDD0, 0xFDEF, 0xFDF0, 0xFEFF, 0xFFFE, 0xFFFF,
               0x1F600, 0x1FFFE, 0x10FFFF, 0x110000, 10 ** 7, 10 ** 8, 10 ** 30]
    texts = [f"a &{n} b&{n[:-1]} &{n.rstrip(';')}x; &&{n}" for n in html5]
    texts += [f"x&#{n};y&#00{n} z&#x{n:x};&#X00{n:X}g" for n in numbers]
    texts += ["", "&", "&&;", "&#;&#x;&#xg", "&amp;lt;", "&notit;&notin;", "&" + "a" * 40 + ";", "&amp" + "b" * 40, "&\u00e9;&amp\u00e9",
              "&\ramp;&\namp;", "&#\u0663;", "&\U0001f600;&lt\U0001f600&#", "no reference"]
    rows = spark.createDataFrame([*((t,) for t in texts), (None,)], "t string")
    got = [tuple(r) for r in rows.select("t", unescape_entities(F.col("t"))).collect()]
    assert got == [*((t, html.unescape(t)) for t in texts), (None, None)]
