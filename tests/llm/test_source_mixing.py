"""Raked margins and the sample's shares. All documents are made up for the test."""

import random
from collections import Counter

from pyspark.sql import functions as F

from tickerflow.llm import source_mixing as sm


def test_margins_and_sample(rows):
    rng = random.Random(9)
    docs = [(i, rng.choices(["a", "b", "c", None], [70, 20, 9, 1])[0], rng.choice("xxy"), "w " * rng.randint(1, 40))
            for i in range(4000)] + [(5000, "a", "x", None), (None, "b", "y", "")]
    table = rows("doc_id long, source string, lang string, text string", *docs)
    margins = {"source": F.col("source"), "lang": F.col("lang")}
    targets = {"source": {"a": 0.4, "b": 0.4}, "lang": 0.0}
    found = sm.mixing_probabilities(table, margins, targets).select("doc_id", "mix.*").collect()
    assert len(found) == len(docs)
    total, expected = Counter(), Counter()
    for r in found:
        for m in margins:
            total[m, r[m]] += r["n_tokens"] * r["factor"]
            expected[m, r[m]] += r["n_tokens"] * (r["probability"] if r["factor"] < 1 else r["factor"])
    for shares in (total, expected):
        whole = sum(v for (m, _), v in shares.items() if m == "lang")
        for key, share in {("source", "a"): 0.4, ("source", "b"): 0.4, ("lang", "x"): 0.5, ("lang", "y"): 0.5}.items():
            assert abs(shares[key] / whole - share) < 0.005
    sample = sm.sample_mix(table, margins, targets)
    assert sample.columns == table.columns
    assert {r["doc_id"] for r in sample.collect()} == {r["doc_id"] for r in found if r["selected"]}
    assert Counter(r["doc_id"] for r in sample.collect()) == Counter({r["doc_id"]: r["copies"] for r in found if r["copies"]})


def test_a_rare_source_does_not_thin_the_others(rows):
    docs = [(i, "ab"[i % 3 == 0], "w " * 50) for i in range(3000)]
    source = {"source": F.col("source")}
    for extra in ([], [(9000, "rare", "word")]):
        table = rows("doc_id long, source string, text string", *docs, *extra)
        kept = sm.sample_mix(table, source, {"source": 0.5}).select("source", sm.word_count(F.col("text")).alias("n"))
        words = {r["source"]: r["n"] for r in kept.groupBy("source").agg(F.sum("n").alias("n")).collect()}
        assert abs(sum(words.values()) / 150_000 - 1) < 0.05
        assert abs(words["a"] / words["b"] - 2 ** 0.5) < 0.1


def test_empty_table(rows):
    table = rows("doc_id long, source string, text string")
    assert sm.sample_mix(table, {"source": F.col("source")}, {"source": 0.5}).count() == 0
