"""Scores against a dictionary model, and probabilities that sum to one. All texts are made up for the test."""

import gc
import math
import random
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tickerflow.llm import katz_model as km


def texts():
    rng = random.Random(4)
    words = [f"w{int(rng.paretovariate(0.7))}" for _ in range(6000)]
    out = [(i, " ".join(words[i * 20:i * 20 + rng.choice([0, 5, 20])]).upper()) for i in range(300)]
    return out + [(300, None), (301, ""), (302, "never seen before"), (5, out[5][1]), (None, "w1 w2")]


class PlainModel:
    def __init__(self, training):
        self.words, self.pairs = Counter(), Counter()
        for text in training:
            seq = (text or "").lower().split() + ["\n"]
            self.words.update(seq)
            self.pairs.update(zip(["\n"] + seq, seq))
        n = lambda c: [sum(v == r for v in c.values()) for r in range(1, 7)]
        self.d1, self.d2 = km.good_turing(n(self.words)), km.good_turing(n(self.pairs))
        self.total = sum(self.words.values())
        cut = lambda c, d: c * (d[c] if c < len(d) else 1)
        self.p1 = {w: cut(c, self.d1) / self.total for w, c in self.words.items()}
        self.unknown = 1 - sum(self.p1.values())
        after = defaultdict(dict)
        for (v, w), c in self.pairs.items():
            after[v][w] = cut(c, self.d2)
        self.p2, self.backoff = {}, {}
        for v, seen in after.items():
            size = self.words[v]
            size += size - sum(seen.values()) <= 1e-6
            self.p2 |= {(v, w): c / size for w, c in seen.items()}
            self.backoff[v] = (1 - sum(seen.values()) / size) / (1 - sum(self.p1[w] for w in seen))

    def p(self, v, w):
        return self.p2.get((v, w)) or self.backoff.get(v, 1.0) * self.p1.get(w, self.unknown)

    def score(self, text):
        seq = (text or "").lower().split() + ["\n"]
        return sum(math.log10(self.p(v, w)) for v, w in zip(["\n"] + seq, seq))


@pytest.mark.parametrize("chunk_bytes", [8_000_000, 2_000])
def test_equals_dictionary_model(rows, monkeypatch, chunk_bytes):
    monkeypatch.setattr(km, "CHUNK_BYTES", chunk_bytes)
    docs = texts()
    model = PlainModel([t for i, t in docs if i is not None and i % 7 != 2])
    for v in [*list(model.words)[:50], "unseen context"]:
        assert math.isclose(sum(model.p(v, w) for w in model.words) + model.p(v, "unseen word"), 1)
    found = km.score_texts(rows("doc_id long, text string", *docs), F.col("doc_id") % 7 != 2).collect()
    key = lambda r: (r[0] is None, r[0] or 0)
    assert len(found) == len(docs)
    for r, (i, t) in zip(sorted(found, key=key), sorted(docs, key=key)):
        seq = (t or "").lower().split() + ["\n"]
        base = sum(math.log10((model.words[w] + 1) / (model.total + len(model.words) + 1)) for w in seq)
        assert (r["doc_id"], r["n_tokens"], r["train_tokens"]) == (i, len(seq), model.total)
        assert r["n_known"] == sum(w in model.words for w in seq)
        assert math.isclose(r["base_score"], base) and math.isclose(r["score"], model.score(t), rel_tol=1e-9)


def test_odd_tables(rows):
    docs = rows("doc_id long, text string", (1, "a b"))
    assert km.score_texts(docs.limit(0), F.lit(True)).count() == 0
    assert [r["score"] for r in km.score_texts(docs, F.lit(None).cast("boolean")).collect()] == [None]
    assert km.score_texts(docs, F.lit(True)).first()["score"] < 0


def test_counting_takes_little_memory_a_token():
    rng, n_words, n = np.random.default_rng(3), 50_000, 1_000_000
    cells = [np.array([n], np.uint32), np.ones(1, np.uint8), rng.integers(0, 2**64, n_words, np.uint64),
             rng.integers(0, n_words, n).astype(np.uint32)]
    row = pa.table({"chunk": [0], "ids": [[1]]} | {name: [km._pack(cell)] for name, cell in
                                                   zip(("lengths", "training", "words", "codes"), cells)})

    def peak(work):
        tracemalloc.start()
        try:
            return work(), tracemalloc.get_traced_memory()[1] / n
        finally:
            tracemalloc.stop()

    requests, asking = peak(lambda: km.Chunk(row, 1).pair_requests())
    answers, answering = peak(lambda: km._answer(requests))
    assert answers["stats"][-1].as_py()[0] == n
    assert asking < 70 and answering < 60


def test_words_do_not_stay_in_memory():
    gc.collect()
    gc.disable()
    try:
        lengths, hashes, codes = km._coded([b"a b A", None, b"b"])
        assert gc.collect() == 0
    finally:
        gc.enable()
    assert (lengths.tolist(), len(hashes), codes.tolist()) == ([4, 1, 2], 3, [0, 1, 0, 2, 2, 1, 2])
