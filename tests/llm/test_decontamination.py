"""Benchmark passages against a plain word-by-word comparison. All texts are made up for the test."""

import random
import re

from tickerflow.llm import decontamination as dc


def plain_words(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def plain_contamination(text, items):
    words, hit, found = plain_words(text), set(), set()
    for item, passage in items:
        own = plain_words(passage)
        size = min(13, len(own))
        for i in range(len(own) - size + 1) if own else ():
            for j in range(len(words) - size + 1):
                if words[j:j + size] == own[i:i + size]:
                    hit.update(range(j, j + size))
                    found.add(str(item))
    return len(words), len(hit), sorted(found)


def cases():
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(60)] + ["Ünï", "École", "x9"]
    items = [(i, " ".join(rng.choices(vocabulary, k=n))) for i, n in enumerate([40, 13, 14, 5, 12, 1, 2, 20, 20])]
    items += [(9, items[0][1]), (10, None), (11, "..."), (12, "a " * 30)]
    docs = [(0, None), (1, ""), (2, "?!"), (3, items[1][1]), (4, "a " * 60), (5, items[0][1].upper() + ".")]
    for i in range(6, 60):
        passage = plain_words(rng.choice(items)[1])
        part = passage[rng.randint(0, 3):len(passage) - rng.randint(0, 3)]
        before, after = (rng.choices(vocabulary[7:], k=rng.randint(0, 40)) for _ in range(2))
        docs.append((i, rng.choice([" ", ", ", "\n-"]).join(before + part + after)))
    return docs + docs[3:6], items


def test_equals_plain_comparison(rows):
    docs, items = cases()
    found = dc.contamination(rows("doc_id long, text string", *docs), rows("item_id long, text string", *items))
    got = sorted((r["doc_id"], r["n_words"], r["n_hit"], list(r["items"])) for r in found.collect())
    assert got == sorted((d, *plain_contamination(t, items)) for d, t in docs)


def test_large_gram_sets_are_shuffled_with_equal_results(rows, monkeypatch):
    docs, items = cases()
    tables = rows("doc_id long, text string", *docs), rows("item_id long, text string", *items)
    counts = lambda: sorted((r["doc_id"], r["n_hit"]) for r in dc.contamination(*tables).collect())
    broadcast = counts()
    monkeypatch.setattr(dc, "MAX_BROADCAST_GRAMS", 0)
    assert counts() == broadcast


def test_removal_keeps_clean_texts_and_extra_columns(rows):
    passage = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen"
    clean = "nothing to see here"
    docs = rows("doc_id long, text string, spans string", (1, f"- Keep this, {passage}! and that.", "s"),
                (2, clean, None), (None, None, None))
    benchmark = rows("item_id long, text string", (7, passage))
    left = dc.remove_contaminated(docs, benchmark).collect()
    assert sorted(str(r["doc_id"]) for r in left) == ["2", "None"] and left[0].asDict().keys() == {"doc_id", "text", "spans"}
    cut = {r["doc_id"]: r["text"] for r in dc.remove_contaminated(docs, benchmark, spans_only=True).collect()}
    assert cut == {1: "- Keep this, and that.", 2: clean, None: None}


def test_empty_tables(rows):
    docs, none = rows("doc_id long, text string", (1, "a b")), rows("item_id long, text string")
    assert [r["n_hit"] for r in dc.contamination(docs, none).collect()] == [0]
    assert dc.contamination(docs.limit(0), none).count() == 0
