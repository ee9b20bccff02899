"""Fingerprints, links and groups against direct computation. All texts are made up for the test."""

import random

import numpy as np
import pytest
import xxhash

from tickerflow.llm import simhash_dedup as sd


def plain_fingerprint(text, size=3):
    words = (text or "").encode().lower().split()
    shingles = [words[i:i + size] for i in range(len(words) - size + 1)] or ([words] if words else [])
    hashes = [xxhash.xxh64_intdigest(b" ".join(s), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(fps, radius):
    label = {i: i for i in fps}
    changed = True
    while changed:
        changed = False
        for i in fps:
            for j in fps:
                if (fps[i] ^ fps[j]).bit_count() <= radius and label[j] < label[i]:
                    label[i], changed = label[j], True
    return label


@pytest.mark.parametrize("text", [None, "", "  ", "One", "one TWO", "a b c", "É é É é x y z " * 40])
def test_fingerprint(text):
    assert sd.fingerprint(text.encode() if text is not None else None) == plain_fingerprint(text)


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 5])
def test_bit_sliced_distances(radius):
    rng = np.random.default_rng(radius)
    fps = rng.integers(-2**63, 2**63 - 1, 10).repeat(20)
    for b in rng.integers(0, 63, (4, 200)):
        fps = fps ^ (np.int64(1) << b)
    links = {(i, int(j)) for i, near in sd.links_within(fps, radius) for j in near}
    plain = [int(f) & (2**64 - 1) for f in fps]
    assert links == {(i, j) for i in range(200) for j in range(i + 1, 200) if (plain[i] ^ plain[j]).bit_count() <= radius}


def test_distant_fingerprints_are_abandoned():
    fps = np.random.default_rng(8).integers(-2**63, 2**63 - 1, 200)
    assert list(sd.links_within(fps, 2)) == []


@pytest.mark.parametrize("max_file", [4096, 1])
@pytest.mark.parametrize("radius", [0, 1, 2])
def test_links_connect_the_same_groups(rows, spark, radius, max_file):
    rng = random.Random(5)
    fps = {}
    for i in range(250):
        base = fps[rng.randrange(i)] if i % 2 else rng.getrandbits(64)
        fps[i] = base ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 3)))
    signed = lambda x: x - 2**64 if x >= 2**63 else x
    links = sd.fingerprint_links(rows("fp long", *[(signed(f),) for f in set(fps.values())]), radius, max_file).collect()
    label = {f: f for f in fps.values()}
    for _ in range(250):
        for r in links:
            a, b = r["root"] % 2**64, r["v"] % 2**64
            label[a] = label[b] = min(label[a], label[b])
    groups = plain_groups(fps, radius)
    assert all((label[fps[i]] == label[fps[j]]) == (groups[i] == groups[j]) for i in fps for j in fps)


def test_groups_of_documents(rows):
    rng = random.Random(2)
    docs = [(i, " ".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.choice([0, 2, 60])))) for i in range(60)]
    docs += [(100 + i, docs[i][1] + " a") for i in range(30)] + [(200, None), (201, docs[59][1].upper())]
    found = sd.near_duplicate_groups(rows("doc_id long, text string", *docs)).collect()
    fps = {i: plain_fingerprint(t) for i, t in docs}
    groups = plain_groups(fps, 2)
    assert sorted((r["doc_id"], r["fingerprint"], r["component_id"]) for r in found) == sorted(
        (i, f"{fps[i]:016x}", groups[i]) for i, _ in docs)


def test_one_document_of_each_group_stays(rows):
    docs = rows("doc_id long, text string, fp string", (5, "a b c d e", "x"), (3, "a b c d e", "y"), (3, "a b c d e", "y"),
                (9, "something else entirely it is", "z"), (None, "no id", None))
    kept = sd.keep_one_of_each_group(docs)
    assert kept.columns == ["doc_id", "text", "fp"]
    assert sorted(str(r["doc_id"]) for r in kept.collect()) == ["3", "9", "None"]
    assert sd.keep_one_of_each_group(docs.limit(0)).count() == 0


def test_missing_and_shared_ids(rows):
    docs = rows("doc_id long, text string", (None, "one two three four"), (None, "one two three four"), (None, "a b c d e"),
                (4, "a b c d e"), (7, "something else entirely it is"), (7, "and now another text with this id"))
    kept = sorted((str(r["doc_id"]), r["text"]) for r in sd.keep_one_of_each_group(docs).collect())
    assert kept == [("4", "a b c d e"), ("7", "and now another text with this id"), ("7", "something else entirely it is"),
                    ("None", "one two three four")]
