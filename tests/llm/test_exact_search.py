"""Highest inner products against brute force. All vectors are made up for the test."""

import random

import numpy as np

from tickerflow.llm import exact_search
from tickerflow.llm.exact_search import LIMIT, top_products


def by_hand(vectors, queries, k):
    best = {}
    for q, x in queries:
        scores = [(-max(-LIMIT, min(LIMIT, sum(a * b for a, b in zip(x, y)))), i) for i, y in vectors
                  if i != q and len(x) == len(y)]
        best |= {(q, rank): (i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)}
    return best


def found(table, queries, k=5):
    return {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in top_products(table, queries, k).collect()}


def test_matches_brute_force_over_many_tiles(rows, monkeypatch):
    monkeypatch.setattr(exact_search, "TILE_CELLS", 60)
    monkeypatch.setattr(exact_search, "SCORE_CELLS", 50)
    rng = random.Random(2)
    vectors = [(i, [rng.randrange(-3, 4) for _ in range(6)]) for i in range(700)]
    vectors += [(i, [2, 2, 2, 0, 0, 1]) for i in range(700, 900)]
    table = rows("vec_id long, embedding array<long>, lane int, ids int", *[(*v, 1, 2) for v in vectors])
    assert found(table, table.where("vec_id % 50 = 0")) == by_hand(vectors, vectors[::50], 5)


def test_odd_vectors(rows):
    vectors = [(1, [2**40, 3]), (2, [2**40, -1]), (3, [-5, 2**62]), (4, [1, 1]), (5, [1, 2, 3]), (6, [1, 2, 3]), (7, []),
               (8, [2**62, 2**62])]
    table = rows("vec_id long, embedding array<long>", *vectors, (9, None), (10, [None, 1]), (None, [1, 1]))
    assert found(table, table) == by_hand(vectors, vectors, 5)


def test_repeated_and_few_rows(rows):
    table = rows("vec_id long, embedding array<long>", (1, [1]), (1, [1]), (2, [3]), (2, [3]))
    assert found(table, table, 3) == {(1, 1): (2, 3), (1, 2): (2, 3), (2, 1): (1, 3), (2, 2): (1, 3)}
    assert found(table.where("vec_id = 1"), table) == {(2, 1): (1, 3), (2, 2): (1, 3)}
    assert found(table.limit(0), table) == {} == found(table, table.limit(0))
