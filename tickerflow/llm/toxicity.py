"""Toxic passages by maximum-scoring segment search.

Model.  Words and word stems get the log-odds of appearing in toxic rather than clean
training texts, smoothed with a Dirichlet prior in proportion to their overall frequency.
Stems catch inflected forms that were never seen.  A word scores by its strongest form;
words without a clearly positive form cost a small constant instead.

Search.  One pass over a text finds all maximal segments: runs of tokens whose total
cannot be raised by moving either end.  The time is linear in the number of tokens.

Calibration.  Segment totals in clean text follow an extreme-value law, so a segment of
total ``S`` in a text of ``n`` tokens has the evidence ``lambda * S - log(K * n)``, with
``lambda`` and ``K`` from the clean training tokens.  A logistic curve fitted on the same
labelled texts turns the evidence of all segments of a text into a score from 0 to 1.

Null and empty texts have no segments and get the lowest score.  Texts are read whole.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerflow._shipping import ship_by_value
from tickerflow.llm.sampling import sample_by_hash

ship_by_value()

#: Labelled texts used for the fit, about; chosen by the hash of their id.
MAX_LABELLED = 20_000
STEM_BYTES = range(4, 9)
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


def tokens(text: bytes | None) -> list[bytes]:
    """Runs of ASCII letters (in lower case) and non-ASCII characters of a UTF-8 text."""
    return (text or b"").translate(_FOLD).split()


def forms(word: bytes) -> list[bytes]:
    """The word and its stems; a stem ends in an asterisk."""
    return [word] + [word[:n] + b"*" for n in STEM_BYTES if n < len(word)]


@dataclass(frozen=True)
class ToxicityModel:
    weights: dict[bytes, float]  # forms with clearly positive log-odds
    cost: float                  # what any other token takes from a segment's total
    decay: float                 # lambda of the extreme-value law
    scale: float                 # K of the extreme-value law
    curve: tuple[float, ...]     # logistic coefficients: constant, then one for each of ``evidence``

    @cached_property
    def starts(self) -> set[bytes]:
        return {f[:STEM_BYTES[0]] for f in self.weights}

    def marked(self, words: list[bytes]) -> list[tuple[int, float]]:
        """Position and score of the words with a known form."""
        get, starts, start = self.weights.get, self.starts, STEM_BYTES[0]
        return [(i, max(found)) for i, w in enumerate(words)
                if w[:start] in starts and (found := [s for f in forms(w) if (s := get(f)) is not None])]


def segments(scores: list[tuple[int, float]], cost: float) -> list[tuple[int, int, float]]:
    """All maximal segments as (first token, last token, total).

    ``scores`` has the position and score of each positive token; every token between two
    of them costs ``cost``.  A list of disjoint candidates is kept, each with the running
    total before it and after it; a new one absorbs the candidates that it improves.  Each
    also knows the nearest one before it with a smaller total before it, so the search for
    that one skips all between and the scan is linear.
    """
    found: list[tuple[int, int, float, float, int]] = []
    total, last = 0.0, -1
    for at, score in scores:
        before = total - cost * (at - last - 1)
        total, last = before + score, at
        first, low = at, before
        k = len(found) - 1
        while k >= 0:
            while k >= 0 and found[k][2] >= low:
                k = found[k][4]
            if k < 0 or found[k][3] >= total:
                break
            first, low, smaller = found[k][0], found[k][2], found[k][4]
            del found[k:]
            k = smaller
        found.append((first, at, low, total, k))
    return [(first, end, high - low) for first, end, low, high, _ in found]


def passages(marked: list[tuple[int, float]], n_words: int, model: ToxicityModel) -> list[tuple[int, int, float]]:
    """Maximal segments as (first word, last word, evidence)."""
    noise = math.log(model.scale * max(n_words, 1))
    return [(a, b, model.decay * s - noise) for a, b, s in segments(marked, model.cost)]


def evidence(marked: list[tuple[int, float]], n_words: int, model: ToxicityModel) -> tuple[float, float]:
    """What the logistic curve reads: the highest evidence of a segment and that of all segments together."""
    each = [max(e, 0.0) for _, _, e in passages(marked, n_words, model)]
    return math.log1p(max(each, default=0.0)), math.log1p(sum(each))


def score(marked: list[tuple[int, float]], n_words: int, model: ToxicityModel) -> float:
    z = model.curve[0] + sum(c * x for c, x in zip(model.curve[1:], evidence(marked, n_words, model)))
    return 1 / (1 + math.exp(-max(-30.0, min(30.0, z))))


def _texts_with(rows: DataFrame, among: dict[bytes, int] | None = None) -> DataFrame:
    """``form`` and ``n``: in how many texts each form stands, or only those ``among`` the given ones."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for b in batches:
            for text in b.column(0):
                found = {f for w in set(tokens(text.as_py())) for f in forms(w)}
                seen.update(found if among is None else found & among.keys())
        yield pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.binary()), pa.array(seen.values(), pa.int64())],
                                         ["form", "n"])

    return rows.select("text").mapInArrow(counted, "form binary, n long").groupBy("form").agg(F.sum("n").alias("n"))


def _decay(histogram: list[tuple[float, float]]) -> float:
    """The positive root of sum(p * exp(x * score)) = 1 over (score, p), by bisection."""
    low, high = 1e-6, 1.0
    value = lambda x: sum(p * math.exp(min(700.0, x * s)) for s, p in histogram) - 1
    while value(high) < 0 and high < 64:
        high *= 2
    for _ in range(60):
        mid = (low + high) / 2
        low, high = (mid, high) if value(mid) < 0 else (low, mid)
    return high


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0) -> tuple[float, ...]:
    """Coefficients of a ridge-penalised logistic regression, by Newton steps."""
    x = np.column_stack([np.ones(len(x)), x])
    beta = np.zeros(x.shape[1])
    penalty = np.diag([1e-6] + [ridge] * (x.shape[1] - 1))
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, x.T @ (y - p) - penalty @ beta)
        beta += step
        if np.abs(step).max() < 1e-6:
            break
    return tuple(float(b) for b in beta)


def fit(labelled: DataFrame, row_id: str = "doc_id", text: str = "text", label: str = "toxic", max_rows: int = MAX_LABELLED,
        prior: float = 100.0, min_odds: float = 2.0, min_z: float = 3.5, min_texts: int = 3,
        cost: float = 0.05) -> ToxicityModel:
    """Fit on about ``max_rows`` labelled texts (1 toxic, 0 clean; rows without label or text are left out).

    Forms count from log-odds of ``min_odds`` and ``min_z`` standard errors on: many common
    words lean a little to one side, and together they would drown the clear ones.

    With only one kind of label, or none, the model finds nothing and scores every text alike.
    """
    rows = (labelled.select(F.col(text).cast("binary").alias("text"), F.col(label).cast("int").alias("label"),
                            F.col(row_id).alias("id"))
            .where("text is not null and label in (0, 1)"))
    rows = sample_by_hash(rows, "id", max_rows).checkpoint()
    totals = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    n1, n0 = totals.get(1, 0), totals.get(0, 0)
    if not n1 or not n0:
        return ToxicityModel({}, cost, 1.0, 1.0, (math.log((n1 + 0.5) / (n0 + 0.5)), 0.0, 0.0))

    def log_odds(y1: int, y0: int) -> tuple[float, float]:
        """Log-odds of a form in y1 toxic and y0 clean texts, and how many standard errors they are above 0."""
        alpha = prior * (y1 + y0) / (n1 + n0)
        odds = math.log((y1 + alpha) / (n1 + prior)) - math.log((y0 + alpha) / (n0 + prior))
        return odds, odds / math.sqrt(1 / (y1 + alpha) + 1 / (y0 + alpha))

    # Fewer toxic texts than this cannot suffice, even if no clean text has the form.
    least = next((y for y in range(min_texts, n1 + 1) if log_odds(y, 0)[1] >= min_z), n1 + 1)
    toxic = {bytes(r["form"]): r["n"] for r in _texts_with(rows.where("label = 1")).where(F.col("n") >= least).collect()}
    clean = {bytes(r["form"]): r["n"] for r in _texts_with(rows.where("label = 0"), toxic).collect()}
    found = {form: log_odds(y1, clean.get(form, 0)) for form, y1 in toxic.items()}
    weights = {form: odds for form, (odds, z) in found.items() if odds >= min_odds and z >= min_z}
    bare = ToxicityModel(weights, cost, 1.0, 1.0, ())

    def seen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mark = pa.list_(pa.struct([("at", pa.int64()), ("odds", pa.float64())]))
        for b in batches:
            words = [tokens(t.as_py()) for t in b.column(0)]
            marks = [[{"at": i, "odds": s} for i, s in bare.marked(w)] for w in words]
            yield pa.RecordBatch.from_arrays([b.column(1), pa.array([len(w) for w in words], pa.int64()),
                                              pa.array(marks, mark)], ["label", "n", "marks"])

    texts = [(r["label"], r["n"], [(m["at"], m["odds"]) for m in r["marks"]])
             for r in rows.mapInArrow(seen, "label int, n long, marks array<struct<at:long,odds:double>>").collect()]
    n_clean = sum(n for y, n, _ in texts if not y) or 1
    hits = Counter(round(s, 2) for y, _, marks in texts if not y for _, s in marks)
    hits = hits or Counter({round(max(weights.values(), default=1.0), 2): 0.5})  # less than one word was seen
    histogram = [(s, c / n_clean) for s, c in hits.items()] + [(-cost, 1 - sum(hits.values()) / n_clean)]
    decay = _decay(histogram)
    scale = sum(p * math.exp(decay * s) for s, p in histogram if s > 0)
    model = ToxicityModel(weights, cost, decay, scale, ())
    curve = _logistic(np.array([evidence(marks, n, model) for _, n, marks in texts]),
                      np.array([y for y, _, _ in texts], dtype=float))
    return ToxicityModel(weights, cost, decay, scale, curve)


def score_texts(docs: DataFrame, model: ToxicityModel, text: str = "text", min_score: float = 0.7) -> DataFrame:
    """``docs`` with ``score``, ``predicted`` (1 from ``min_score`` on) and ``toxic_passages``.

    Each passage has its first and last word and its evidence; those below 0 are left
    out.  Columns of ``docs`` with these names are replaced.
    """
    added = ["score", "predicted", "toxic_passages"]
    kept = [c for c in docs.columns if c not in added]

    @F.pandas_udf("score double, passages array<struct<first:int,last:int,evidence:double>>")
    def scored(texts: pd.Series) -> pd.DataFrame:
        scores, found = [], []
        for text in texts:
            words = tokens(text)
            marked = model.marked(words)
            scores.append(score(marked, len(words), model))
            found.append([{"first": a, "last": b, "evidence": e} for a, b, e in passages(marked, len(words), model)
                          if e >= 0])
        return pd.DataFrame({"score": scores, "passages": found})

    found = docs.select(*kept, scored(F.coalesce(F.col(text), F.lit("")).cast("binary")).alias("_found"))
    return found.select(*kept, F.col("_found.score").alias("score"),
                        (F.col("_found.score") >= min_score).cast("int").alias("predicted"),
                        F.col("_found.passages").alias("toxic_passages"))


def remove_toxic(docs: DataFrame, model: ToxicityModel, text: str = "text", min_score: float = 0.7) -> DataFrame:
    """``docs`` without the texts that score ``min_score`` or more; columns stay as they are."""
    packed = docs.select(F.struct(*docs.columns).alias("_row"), F.col(text).alias("_text"))
    return score_texts(packed, model, "_text", min_score).where("predicted = 0").select("_row.*")
