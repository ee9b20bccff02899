"""Nearest neighbours against brute force. All vectors are made up for the test."""

from dataclasses import replace

import numpy as np

from tickerflow.llm.vector_search import VectorIndex, fit_index, nearest, usable_vectors


def test_recall_scores_and_odd_vectors(rows):
    rng = np.random.default_rng(3)
    x = rng.standard_normal((3000, 24)) + rng.integers(0, 4, 3000)[:, None]
    x[100:400] = x[5] + 0.01 * rng.standard_normal((300, 24))
    x[400:420] = x[7]
    odd = [(5000, None), (5001, [0.0] * 24), (5002, [float("nan")] + [1.0] * 23), (5003, [None] + [1.0] * 23),
           (5004, [1.0] * 3), (5005, [float("inf")] * 24), (None, [1.0] * 24)]
    table = rows("vec_id long, embedding array<double>, list int", *[(i, v.tolist(), 1) for i, v in enumerate(x)],
                 *[(*o, None) for o in odd])
    found = {}
    for r in nearest(table, table.where("vec_id % 50 = 0 or vec_id = 7"), k=10).collect():
        found.setdefault(r["query_id"], {})[r["rank"]] = (r["vec_id"], r["score"])
    hits = 0
    assert len(found) == 61
    for q, got in found.items():
        distances = np.sqrt(((x - x[q]) ** 2).sum(1))
        distances[q] = np.inf
        best = np.lexsort((np.arange(len(x)), distances))[:10]
        assert sorted(got) == list(range(1, 11))
        assert np.allclose([got[i][1] for i in range(1, 11)], [distances[got[i][0]] for i in range(1, 11)], rtol=1e-12)
        hits += len(set(best) & {v for v, _ in got.values()})
    assert hits >= 0.95 * 610
    assert [found[7][i][0] for i in range(1, 11)] == list(range(400, 410))


def test_small_tables(rows):
    table = rows("vec_id long, embedding array<float>", (1, [1.0, 0.0]), (2, [1.0, 1.0]), (3, [4.0, 4.0]))
    assert [(r["vec_id"], r["rank"]) for r in nearest(table, table.where("vec_id = 1")).orderBy("rank").collect()] == [
        (2, 1), (3, 2)]
    assert nearest(table.limit(0), table).count() == 0


def test_results_come_from_the_indexed_vectors(rows):
    x = np.random.default_rng(4).standard_normal((2400, 16))
    table = rows("vec_id long, embedding array<double>", *enumerate(x.tolist()))
    index = fit_index(usable_vectors(table))
    assert len(index.sample) < 1000
    index = replace(index, sample_ids=index.sample_ids + 1_000_000)
    found = {}
    for r in nearest(table, table.where("vec_id % 40 = 0"), index=index).collect():
        found.setdefault(r["query_id"], set()).add(r["vec_id"])
    best = {q: set(((x - x[q]) ** 2).sum(1).argsort()[1:11].tolist()) for q in range(0, 2400, 40)}
    assert all(len(v) == 10 and max(v) < 2400 for v in found.values())
    assert sum(len(best[q] & found[q]) for q in best) >= 0.95 * 600


def test_queries_with_short_lists_search_all(rows):
    corners = np.array([[9.0, 0.0], [0.0, 9.0], [-9.0, 0.0], [0.0, -9.0]])
    x = np.repeat(corners, 5, 0) + np.random.default_rng(5).random((20, 2))
    table = rows("vec_id long, embedding array<double>", *enumerate(x.tolist()))
    index = VectorIndex(np.eye(2), corners, 1, np.arange(20), x)
    found = nearest(table, table.where("vec_id = 0"), index=index).orderBy("rank").collect()
    assert [r["vec_id"] for r in found] == ((x - x[0]) ** 2).sum(1).argsort()[1:11].tolist()


def test_large_tables_get_more_lists(rows):
    rng = np.random.default_rng(6)
    x = rng.standard_normal((60, 16))[rng.integers(0, 60, 6000)] * 4 + rng.standard_normal((6000, 16))
    x[1000:1300] = x[0]
    table = rows("vec_id long, embedding array<double>", *enumerate(x.tolist()))
    shares = []
    for list_rows in (16_384, 20):
        index = fit_index(usable_vectors(table), list_rows=list_rows)
        shares.append((len(index.lists), index.n_probes / len(index.lists)))
        found = {}
        for r in nearest(table, table.where("vec_id % 60 = 0"), index=index).collect():
            found.setdefault(r["query_id"], {})[r["vec_id"]] = r["score"]
        hits = 0
        for q in range(0, 6000, 60):
            distances = np.sqrt(((x - x[q]) ** 2).sum(1))
            distances[q] = np.inf
            hits += sum(score <= np.sort(distances)[9] + 1e-9 for score in found[q].values())
        assert hits >= 0.95 * 1000
    assert shares[1][0] > 5 * shares[0][0] and shares[1][1] < shares[0][1]
