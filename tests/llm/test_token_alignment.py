"""Aligned tokens against byte offsets that are counted token by token. All texts are made up for the test."""

import hashlib
import os
from collections import Counter

import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tickerflow.llm.token_alignment import TokenizerPair, align, byte_level_alphabet, link_counts, rate_links

TEXTS = ["Hello world, hello tokens.", "naïve café — 日本語 ሴ ꙮ", "\U0001F600\U0001F9D1‍\U0001F680 ok", "  two  spaces\t\r\n\x00",
         "one <|endoftext|> and </s> <unk> <0x41>", "under▁score", "é ﬁ ｱ K", "a", " ", "same text", "same text",
         "a  b \u3000c \u180ed\x1c e\u00a0f 's it's  'll", " lead and trail ", "x\n y \n\n z\t w", "1 2 3 , . ; don't 've 42nd",
         "word " * 4000, "x" * 5000, "", None]


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"


def by_hand(files):
    a, b = Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    a.encode_special_tokens = True
    alphabet = byte_level_alphabet()

    def split(text):
        ids = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
        pieces = ([bytes(alphabet[c] for c in a.id_to_token(i)) for i in ids[0]],
                  [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode()
                   for i, p in ((i, b.id_to_piece(i)) for i in ids[1])])
        if not text or any(b"".join(p) != (" " + text).encode() for p in pieces):
            return []
        groups, rest, ends = [], [list(zip(i, p)) for i, p in zip(ids, pieces)], [0, 0]
        while rest[0]:
            group = [[], []]
            while not group[0] or ends[0] != ends[1]:
                side = 0 if ends[0] <= ends[1] and rest[0] and (not group[0] or ends[0] < ends[1]) else 1
                token, piece = rest[side].pop(0)
                group[side].append(token)
                ends[side] += len(piece)
            groups.append(group)
        return groups

    return split


def test_matches_counted_bytes(rows, files):
    split = by_hand(files)
    expected = {i: split(t or "") for i, t in enumerate(TEXTS)}
    counts = Counter((g[0][-1], g[1][-1]) for groups in expected.values() for g in groups)
    highest = {}
    for (_, b), n in counts.items():
        highest[b] = max(n, highest.get(b, 0))
    table = rows("doc_id long, text string, groups int, n long", *[(i, t, 1, 2) for i, t in enumerate(TEXTS)])
    aligned = align(table, TokenizerPair.from_files(*files)).cache()
    assert {(r["a_id"], r["b_id"]): r["n"] for r in link_counts(aligned).collect()} == counts
    got = {r["doc_id"]: r for r in rate_links(aligned, link_counts(aligned)).collect()}
    for i, groups in expected.items():
        r, links = got[i], [(g[0][-1], g[1][-1]) for g in groups]
        assert r["groups"] == ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        assert (r["n_a"], r["n_b"]) == tuple(sum(len(g[s]) for g in groups) for s in (0, 1))
        assert r["n_groups"] == r["n_links"] == len(links)
        assert r["n_best"] == sum(counts[p] == highest[p[1]] for p in links)
        assert r["count_sum"] == sum(counts[p] for p in links)
    digests = {r["doc_id"]: r["groups"] for r in align(table, TokenizerPair.from_files(*files), digest=True).collect()}
    assert digests == {i: r["groups"] and hashlib.sha256(r["groups"].encode()).hexdigest() for i, r in got.items()}
    assert [i for i, g in expected.items() if not g] == [5, 17, 18]


def test_tables_without_tokens(rows, files):
    pair = TokenizerPair.from_files(*files)
    for table in (rows("doc_id long, text string"), rows("doc_id long, text string", (None, None), (None, ""))):
        aligned = align(table, pair)
        rated = rate_links(aligned, link_counts(aligned))
        assert rated.where(F.coalesce("n_a", F.lit(0)) + F.col("count_sum") != 0).count() == 0
        assert rated.count() == table.count()


def test_a_worker_keeps_its_tokenizers(spark, files):
    kept_pair = TokenizerPair.from_files(*files).kept_by_workers(spark)

    def uses(_):
        pair = kept_pair()
        pair.uses = getattr(pair, "uses", 0) + 1
        yield os.getpid(), pair.uses

    found = spark.sparkContext.parallelize(range(24), 24).mapPartitions(uses).collect()
    tasks = Counter(pid for pid, _ in found)
    assert sorted(found) == sorted((pid, n) for pid, count in tasks.items() for n in range(1, count + 1))


def test_tasks_get_small_batches(spark, files):
    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    docs = spark.range(0, 400, 1, 1).selectExpr("id AS doc_id", "repeat('word ', 10000) AS text")
    align(docs, TokenizerPair.from_files(*files))
    sizes = docs.mapInArrow(lambda batches: (pa.RecordBatch.from_pydict({"n": [b.nbytes]}) for b in batches), "n long")
    assert max(r.n for r in sizes.collect()) < 5_000_000
