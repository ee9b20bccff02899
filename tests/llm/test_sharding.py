"""Shards of equal bytes: balance, whole groups of equal texts and gapless slots. All texts are made up."""

import random
from collections import defaultdict

from tickerflow.llm.sharding import shard_by_bytes


def check(found, docs, n_shards, tolerance=0.02):
    assert sorted((r["doc_id"], r["text"] or "") for r in found) == sorted((d, t or "") for d, t in docs)
    slots, sizes, shards_of = defaultdict(list), [0] * n_shards, defaultdict(set)
    for r in found:
        slots[r["shard"]].append(r["slot"])
        sizes[r["shard"]] += len((r["text"] or "").encode()) + 1
        shards_of[r["text"] or ""].add(r["shard"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    share = sum(sizes) / n_shards
    assert max(abs(s - share) for s in sizes) <= 2 * tolerance * share
    return shards_of


def test_equal_bytes_and_whole_groups(rows):
    rng = random.Random(1)
    docs = [(i, "é" * rng.randint(0, 300) + str(i)) for i in range(3000)]
    docs += [(3000 + i, "copy " * 20) for i in range(150)] + [(4000, None), (4001, "")]
    found = shard_by_bytes(rows("doc_id long, text string", *docs), 4, tolerance=0.02, slot_rows=100).collect()
    assert all(len(s) == 1 for s in check(found, docs, 4).values())


def test_a_group_larger_than_a_shard_is_divided(rows):
    docs = [(i, "the same text" if i % 3 else f"text {i} {'x' * (i % 50)}") for i in range(6000)]
    found = shard_by_bytes(rows("doc_id long, text string", *docs), 8, tolerance=0.03).collect()
    check(found, docs, 8, tolerance=0.06)


def test_odd_tables(rows):
    empty = rows("doc_id long, text string")
    assert shard_by_bytes(empty).count() == 0
    few = rows("doc_id long, text string, shard string", (1, "a", "x"), (None, None, "y"), (1, "a", "x"))
    found = shard_by_bytes(few).collect()
    assert len(found) == 3 and found[0].asDict().keys() == {"doc_id", "text", "shard", "slot"}
