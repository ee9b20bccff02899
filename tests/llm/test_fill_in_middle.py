"""Rearranged texts against cuts over a plain token list. All texts are made up for the test."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from tickerflow.llm.fill_in_middle import TokenSkipList, fill_in_middle, restored

TOKEN = re.compile(r"[A-Za-z]+|[^A-Za-z]", re.DOTALL)


def by_hand(doc_id, text):
    tokens = TOKEN.findall(text or "")
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(tokens), "plain", None, None, text or ""
    a, b = sorted(x % (len(tokens) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(t) for t in (tokens[:a], tokens[a:b], tokens[b:]))
    if h[3] % 100 < 20:
        return len(tokens), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(tokens), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_skip_list_finds_every_border():
    for text in ["", "a", "ab cd", "\U0001F600é\x00x\n\ny" * 40, "word, " * 900, "x" * 500]:
        tokens = TOKEN.findall(text)
        found = TokenSkipList(text, seed=len(text))
        assert found.n == len(tokens)
        assert [found.offset(r) for r in range(found.n + 1)] == [
            sum(map(len, tokens[:r])) for r in range(found.n + 1)]


def test_matches_plain_cuts_and_restores(rows):
    rng = random.Random(5)
    texts = ["".join(rng.choice(["ab", "Cde", " ", "\n", "é", "\U0001F600", "7", "<", ">", "P", "\r\n"])
                     for _ in range(rng.randrange(60))) for _ in range(400)]
    texts += [None, "", "one <M> two", "same", "same", "<", "<P", "Sı K", "long text " * 30000]
    table = rows("doc_id long, text string, form int, output string", *[(i, t, 1, "x") for i, t in enumerate(texts)])
    made = fill_in_middle(table).withColumn("back", restored(F.col("output"), F.col("form")))
    got = {r["doc_id"]: r for r in made.collect()}
    assert {r["form"] for r in got.values()} == {"plain", "psm", "spm"}
    for i, text in enumerate(texts):
        r = got[i]
        assert (r["n"], r["form"], r["prefix_chars"], r["middle_chars"], r["output"]) == by_hand(i, text)
        assert r["back"] == (text or "")


def test_odd_tables(rows):
    assert fill_in_middle(rows("doc_id long, text string")).count() == 0
    both = fill_in_middle(rows("doc_id long, text string", (None, "a b c"), (None, "a b c"))).collect()
    assert both[0] == both[1] and both[0]["doc_id"] is None
