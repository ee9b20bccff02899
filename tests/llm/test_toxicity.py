"""Segment search against all intervals, and held-out accuracy. All texts and labels are made up for the test."""

import random

from tickerflow.llm import toxicity as tx


def plain_segments(scores, cost):
    """Maximal segments by their definition: take the best interval, then search on both sides of it."""
    if not scores:
        return []
    n = scores[-1][0] + 1
    value = dict(scores)
    prefix = [0.0]
    for i in range(n):
        prefix.append(prefix[-1] + value.get(i, -cost))

    def search(lo, hi):
        best = max(((prefix[b] - prefix[a], -(b - a), -a, a, b) for a in range(lo, hi) for b in range(a + 1, hi + 1)),
                   default=(0,))
        if best[0] <= 1e-12:
            return []
        return search(lo, best[3]) + [(best[3], best[4] - 1)] + search(best[4], hi)

    return search(0, n)


def test_segments_equal_definition():
    rng = random.Random(6)
    for _ in range(300):
        at = sorted(rng.sample(range(30), rng.randint(0, 9)))
        scores = [(i, rng.random() * 4 + 0.1) for i in at]
        cost = rng.choice([0.11, 0.53, 1.7])
        assert [(a, b) for a, b, _ in tx.segments(scores, cost)] == plain_segments(scores, cost)


def labelled_texts(n):
    rng = random.Random(8)
    plain = [f"word{i}" for i in range(300)]
    rude = ["blargh", "fnordish", "fnordly", "fnorded", "fnordest"]
    out = []
    for i in range(n):
        words = rng.choices(plain, k=rng.randint(20, 300))
        toxic = int(i % 5 == 0)
        for _ in range(4 * toxic):
            words.insert(rng.randrange(len(words)), rng.choice(rude))
        out.append((i, " ".join(words), toxic))
    return out


def test_held_out_texts(rows):
    texts = labelled_texts(900)
    model = tx.fit(rows("doc_id long, text string, toxic int", *texts[:600], (None, None, 1), (7, "x", None)))
    held_out = rows("doc_id long, text string, toxic int, score string", *[(*t, "own") for t in texts[600:]],
                    (None, None, 0, "own"), (901, "", 0, None), (902, "fnordoso blargh fnordoso", 1, None))
    found = tx.score_texts(held_out, model).collect()
    assert len(found) == 303 and all(r["predicted"] == r["toxic"] and 0 <= r["score"] <= 1 for r in found)
    assert all(bool(r["toxic_passages"]) >= bool(r["toxic"]) for r in found)
    kept = tx.remove_toxic(held_out, model)
    assert kept.columns == held_out.columns and {r["toxic"] for r in kept.collect()} == {0}


def test_without_labels(rows):
    docs = rows("doc_id long, text string, toxic int", (1, "some text", 0))
    for labelled in (docs.limit(0), docs):
        assert tx.score_texts(docs, tx.fit(labelled)).first()["predicted"] == 0


def test_fit_on_a_sample(rows):
    texts = labelled_texts(900)
    model = tx.fit(rows("doc_id long, text string, toxic int", *texts), max_rows=500)
    found = tx.score_texts(rows("text string, toxic int", *[t[1:] for t in texts]), model).collect()
    assert sum(r["predicted"] == r["toxic"] for r in found) > 850


def test_long_texts_are_scanned_once():
    # Every candidate starts lower than the one before it, which once made the scan quadratic.
    marks = [(3 * i, 1.0 - i * 1e-7) for i in range(300_000)]
    assert len(tx.segments(marks, 0.6)) == len(marks)
