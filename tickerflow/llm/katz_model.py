"""Language-model scores from a Katz backoff bigram model of the corpus.

Counts are discounted by Good-Turing.  What the discounts take from the words seen after a
context goes to all other words in proportion to their unigram probability, with backoff
weights that make every context's probabilities sum to exactly one.  Words that no training
text has share the unigram mass of the discounts.

The corpus is tokenised once into chunks of a few megabytes, stored as a table.  Counting
and look-up are one exchange: every chunk sends each of its distinct keys once, with its
own count, to the key's bucket; the bucket adds them up and answers each chunk.  Frequent
words and pairs thus cost one entry per chunk, never one per occurrence, and no table has
to fit into one task or the driver.  Three exchanges give word counts, pair counts and, per
context, the sums behind its backoff weight; each one's answers are stored as a table.

A text is its words (runs without ASCII white space, A-Z in lower case) and one end token,
so null and empty texts are scored as a lone end.  With no training texts, all scores are
null except the add-one score, which is then zero for every token.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerflow._shipping import ship_by_value
from tickerflow.plans.staging import stage
from tickerflow.session import small_text_batches

ship_by_value()

CHUNK_BYTES = 12_000_000
BUCKET_KEYS = 1_000_000
#: Counts up to this one are discounted.
LARGEST_DISCOUNTED = 5
END = b"\n"
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
ANSWER = "chunk long, bucket int, totals binary, owned binary, stats array<double>"
REQUEST = "chunk long, bucket int, keys binary, amounts binary"
SCORES = "n_tokens long, n_known long, base_score double, score double"


def _pack(values: np.ndarray) -> bytes:
    """An array's bytes, compressed: word codes and counts are mostly small."""
    return zstandard.compress(np.ascontiguousarray(values), 1)


def _unpack(cell: pa.Scalar, kind: type) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(cell.as_py()), kind)


def _coded(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The texts' lengths in tokens, the hashes of their distinct words and every token as a number of its word."""
    code: dict = defaultdict()
    code.default_factory = code.__len__
    lengths, codes = [], []
    for text in texts:
        words = (text or b"").lower().split()
        words.append(END)
        lengths.append(len(words))
        codes.append(np.fromiter(map(code.__getitem__, words), np.uint32, len(words)))
    code.default_factory = None  # it refers to the dictionary, which would stay in memory
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, code), np.uint64, len(code))
    return np.array(lengths, np.uint32), hashes, np.concatenate(codes)


def tokenise(docs: DataFrame) -> DataFrame:
    """Chunks of the corpus: the documents' ids and lengths, the distinct words' hashes and the word codes.

    ``docs`` has ``doc_id``, ``text`` (binary) and ``training`` (whether the model learns from it).
    """
    id_type = docs.schema["doc_id"].dataType

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 24

        def chunk(ids: list, training: list, texts: list) -> pa.RecordBatch:
            lengths, hashes, codes = _coded(texts)
            packed = [lengths, np.array(training, np.uint8), hashes, codes]
            return pa.RecordBatch.from_arrays(
                [pa.array([number]), pa.array([ids], pa.list_(id_arrow))] + [pa.array([_pack(a)]) for a in packed],
                ["chunk", "ids", "lengths", "training", "words", "codes"])

        ids, training, texts, size = [], [], [], 0
        id_arrow = pa.int64()
        for b in batches:
            id_arrow = b.schema.field(0).type
            for doc, text, learn in zip(b.column(0).to_pylist(), b.column(1), b.column(2).to_pylist()):
                ids.append(doc), training.append(bool(learn)), texts.append(text.as_py())
                size += len(texts[-1] or b"") + 64
                if size >= CHUNK_BYTES:
                    yield chunk(ids, training, texts)
                    number, ids, training, texts, size = number + 1, [], [], [], 0
        if ids:
            yield chunk(ids, training, texts)

    return (docs.select("doc_id", "text", "training")
            .mapInArrow(chunks, f"chunk long, ids array<{id_type.simpleString()}>, lengths binary, training binary, "
                                "words binary, codes binary"))


def _distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct values in order, where each comes first, and the place of every value among them.

    Positions take 32 bits, and no more than two arrays of 64-bit numbers are added to ``values`` at a time.
    """
    order = np.argsort(values, kind="stable").astype(np.int32)
    ordered = values[order]
    begins = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])[:len(values)]).astype(np.int32)
    distinct, at = ordered[begins], np.empty(len(values), np.int32)
    del ordered
    at[order] = np.repeat(np.arange(len(begins), dtype=np.int32), np.diff(begins, append=np.int32(len(values))))
    return distinct, order[begins], at


def _by_bucket(keys: np.ndarray, buckets: int) -> list[tuple[int, np.ndarray]]:
    """Positions of the keys of each bucket."""
    at = (keys % np.uint64(buckets)).astype(np.min_scalar_type(buckets))
    order = np.argsort(at, kind="stable")
    found, starts = np.unique(at[order], return_index=True)
    return list(zip(found.tolist(), np.split(order, starts[1:])))


def _requests(chunk: int, keys: np.ndarray, amounts: np.ndarray, buckets: int) -> pa.Table:
    """One row for each bucket with this chunk's keys; ``amounts`` has a row for each key."""
    parts = _by_bucket(keys, buckets)
    return pa.table({"chunk": pa.array([chunk] * len(parts), pa.int64()),
                     "bucket": pa.array([b for b, _ in parts], pa.int32()),
                     "keys": pa.array([_pack(keys[i]) for _, i in parts], pa.binary()),
                     "amounts": pa.array([_pack(amounts[i]) for _, i in parts], pa.binary())})


def _answer(requests: pa.Table) -> pa.Table:
    """The totals of one bucket's keys for every chunk that asked.

    ``owned`` marks each key with a total for exactly one chunk.  One more row, for chunk
    -1, has the sum of the first amounts, the number of keys with a total and how many
    have a total of 1, 2 and so on.
    """
    keys = [_unpack(k, np.uint64) for k in requests["keys"]]
    ends = np.cumsum([len(k) for k in keys])[:-1]
    keys = np.concatenate(keys)
    distinct, _, at = _distinct(keys)
    n_distinct = len(distinct)
    del keys, distinct
    amounts = np.concatenate([_unpack(a, np.float64) for a in requests["amounts"]]).reshape(len(at), -1)
    totals = np.column_stack([np.bincount(at, amounts[:, c], n_distinct) for c in range(amounts.shape[1])])
    given = np.flatnonzero(amounts[:, 0] > 0).astype(np.int32)
    del amounts
    owner = np.full(n_distinct, -1, np.int32)
    owner[at[given[::-1]]] = given[::-1]  # the first one is written last
    owned = np.zeros(len(at), np.uint8)
    owned[owner[owner >= 0]] = 1
    first = totals[:, 0]
    small = np.bincount(np.minimum(first, LARGEST_DISCOUNTED + 2).astype(np.int64), minlength=LARGEST_DISCOUNTED + 3)
    stats = [float(first.sum()), float((first > 0).sum()), *map(float, small[1:LARGEST_DISCOUNTED + 2])]
    n = len(requests)
    return pa.table({"chunk": pa.concat_arrays([*requests["chunk"].chunks, pa.array([-1], pa.int64())]),
                     "bucket": pa.concat_arrays([*requests["bucket"].chunks, requests["bucket"].chunks[0][:1]]),
                     "totals": pa.array([_pack(totals[i]) for i in np.split(at, ends)] + [None], pa.binary()),
                     "owned": pa.array([_pack(o) for o in np.split(owned, ends)] + [None], pa.binary()),
                     "stats": pa.array([None] * n + [stats], pa.list_(pa.float64()))})


def _read(answers: pa.Table, keys: np.ndarray, buckets: int, columns: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Totals and ownership in the order of ``keys``."""
    totals, owned = np.zeros((len(keys), columns)), np.zeros(len(keys), bool)
    rows = {b: i for i, b in enumerate(answers["bucket"].to_pylist())}
    for bucket, at in _by_bucket(keys, buckets):
        totals[at] = _unpack(answers["totals"][rows[bucket]], np.float64).reshape(-1, columns)
        owned[at] = _unpack(answers["owned"][rows[bucket]], np.uint8)
    return totals, owned


def good_turing(counts: list[float]) -> np.ndarray:
    """Discount factors for counts 0 to ``LARGEST_DISCOUNTED``, by how many keys have count 1, 2 and so on.

    Where the counts of a small corpus give no valid factors, half a count is taken instead.
    """
    k = LARGEST_DISCOUNTED
    r = np.arange(1, k + 1)
    n = np.array(counts[:k + 1])
    with np.errstate(divide="ignore", invalid="ignore"):
        cut = (k + 1) * n[k] / n[0]
        factors = ((r + 1) * n[1:] / (r * n[:k]) - cut) / (1 - cut)
    if not np.all(np.isfinite(factors) & (factors > 0) & (factors < 1)):
        factors = (r - 0.5) / r
    return np.concatenate([[1.0], factors])


class Chunk:
    """One chunk of the corpus as arrays, with what the exchanges have answered so far."""

    def __init__(self, row: pa.Table, buckets: int):
        get = lambda name, kind: _unpack(row[name][0], kind)
        self.number, self.ids = row["chunk"][0].as_py(), row["ids"].chunk(0)[0].values
        self.lengths, self.words = get("lengths", np.uint32).astype(np.int64), get("words", np.uint64)
        self.codes = get("codes", np.uint32)
        self.training = np.repeat(get("training", np.uint8), self.lengths)
        self.buckets = buckets
        # The context of a text's first word is the end token before it.
        self.context = np.concatenate([self.codes[self.lengths[0] - 1:self.lengths[0]], self.codes[:-1]])
        self._pairs = None

    @property
    def pairs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Distinct (context, word) pairs: their keys, the position of one occurrence and each token's pair."""
        if self._pairs is None:
            local, first, at = _distinct(self.context.astype(np.int64) * len(self.words) + self.codes)
            context, word = self.words[local // len(self.words)], self.words[local % len(self.words)]
            mixed = (context * np.uint64(0x9E3779B97F4A7C15)) ^ (context >> np.uint64(29)) ^ word
            mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
            self._pairs = mixed ^ (mixed >> np.uint64(32)), first, at
        return self._pairs

    def word_requests(self) -> pa.Table:
        return _requests(self.number, self.words, np.bincount(self.codes, self.training, len(self.words)), self.buckets)

    def pair_requests(self) -> pa.Table:
        keys, _, at = self.pairs
        return _requests(self.number, keys, np.bincount(at, self.training, len(keys)), self.buckets)


class KatzWeights:
    """Probabilities from counts."""

    def __init__(self, word_stats: list[float], pair_stats: list[float] | None = None):
        self.total, self.distinct = word_stats[:2]
        self.word_factors = good_turing(word_stats[2:])
        self.pair_factors = good_turing(pair_stats[2:]) if pair_stats else None
        r = np.arange(1, LARGEST_DISCOUNTED + 1)
        freed = (np.array(word_stats[2:2 + LARGEST_DISCOUNTED]) * r * (1 - self.word_factors[1:])).sum()
        # Without small counts nothing is freed; one more token then stands for the unknown words.
        self.word_total = self.total if freed > 0 else self.total + 1
        self.unknown = max(freed, 0.0 if freed > 0 else 1.0) / self.word_total

    @staticmethod
    def _discounted(counts: np.ndarray, factors: np.ndarray) -> np.ndarray:
        small = np.minimum(counts, LARGEST_DISCOUNTED + 1).astype(np.int64)
        return counts * np.append(factors, 1.0)[small]

    def of_words(self, counts: np.ndarray) -> np.ndarray:
        return np.where(counts > 0, self._discounted(counts, self.word_factors) / self.word_total, self.unknown)

    def of_pairs(self, counts: np.ndarray) -> np.ndarray:
        """Discounted counts."""
        return self._discounted(counts, self.pair_factors)

    @staticmethod
    def context_total(counts: np.ndarray, discounted: np.ndarray) -> np.ndarray:
        """What a context's discounted counts are divided by: one more if they leave nothing for other words."""
        return np.where(counts - discounted > 1e-6, counts, counts + 1)


def _stored(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """``df`` as a stored table, with its shuffle files deleted once it is written."""
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        return stage(spark, df, name)
    finally:
        spark.conf.unset(SHUFFLE_CLEANUP) if before is None else spark.conf.set(SHUFFLE_CLEANUP, before)


def _exchange(requests: DataFrame, name: str) -> tuple[DataFrame, list[float]]:
    """Stored answers and their statistics over all buckets."""
    def answer(t: pa.Table) -> pa.Table:
        return _answer(t)

    spark = requests.sparkSession
    answers = _stored(spark, requests.groupBy("bucket").applyInArrow(answer, ANSWER), name)
    sums = answers.where("chunk = -1").agg(*[F.sum(F.col("stats")[i]) for i in range(LARGEST_DISCOUNTED + 3)]).first()
    return answers.where("chunk >= 0").select("chunk", "bucket", "totals", "owned"), [x or 0.0 for x in sums]


def _with_answers(chunks: DataFrame, answers: dict[str, DataFrame], work: Callable, schema: str) -> DataFrame:
    """Apply ``work`` to each chunk's row and its answers by name."""
    every, names = None, list(answers)
    for name, df in answers.items():
        named = df.withColumn("name", F.lit(name))
        every = named if every is None else every.unionByName(named)

    def apply(row: pa.Table, rows: pa.Table) -> pa.Table:
        return work(row, {n: rows.filter(pc.equal(rows["name"], n)) for n in names})

    return chunks.groupBy("chunk").cogroup(every.groupBy("chunk")).applyInArrow(apply, schema)


def score_texts(docs: DataFrame, training: Column, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Scores of all texts by a model of those where ``training`` is true.

    Per row: ``doc_id``, ``n_tokens``, ``n_known`` (tokens that training texts have),
    ``train_tokens``, ``base_score`` (add-one unigram) and ``score``, both as log10 of the
    text's probability.
    """
    spark = docs.sparkSession
    small_text_batches(spark)
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("binary").alias("text"),
                       F.coalesce(training, F.lit(False)).alias("training"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    chunks = stage(spark, tokenise(rows), "token_chunks")
    n_tokens = chunks.agg(F.sum(F.length("codes"))).first()[0] or 0
    buckets = max(8, n_tokens // 4 // BUCKET_KEYS)

    def ask_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for i in range(b.num_rows):
                yield from Chunk(pa.Table.from_batches([b.slice(i, 1)]), buckets).word_requests().to_batches()

    def ask_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for i in range(b.num_rows):
                yield from Chunk(pa.Table.from_batches([b.slice(i, 1)]), buckets).pair_requests().to_batches()

    words, word_stats = _exchange(chunks.mapInArrow(ask_words, REQUEST), "word_counts")
    pairs, pair_stats = _exchange(chunks.mapInArrow(ask_pairs, REQUEST), "pair_counts")
    model = KatzWeights(word_stats, pair_stats)

    def ask_contexts(row: pa.Table, answers: dict[str, pa.Table]) -> pa.Table:
        """Per context, the discounted counts and unigram probabilities of the pairs that this chunk owns."""
        c = Chunk(row, buckets)
        counts = _read(answers["words"], c.words, buckets)[0][:, 0]
        keys, first, _ = c.pairs
        seen, owned = _read(answers["pairs"], keys, buckets)
        at = first[owned]
        sums = [np.bincount(c.context[at], x, len(c.words))
                for x in (model.of_pairs(seen[owned, 0]), model.of_words(counts)[c.codes[at]])]
        return _requests(c.number, c.words, np.column_stack(sums), buckets)

    found = {"words": words, "pairs": pairs}
    contexts, _ = _exchange(_with_answers(chunks, found, ask_contexts, REQUEST), "context_sums")

    def score(row: pa.Table, answers: dict[str, pa.Table]) -> pa.Table:
        c = Chunk(row, buckets)
        counts = _read(answers["words"], c.words, buckets)[0][:, 0]
        keys, first, at = c.pairs
        pair, context = _read(answers["pairs"], keys, buckets)[0][:, 0], c.context[first]
        discounted, covered = _read(answers["contexts"], c.words, buckets, 2)[0].T
        total = np.maximum(model.context_total(counts, discounted), 1)
        unigram = model.of_words(counts)
        backoff = np.where(counts > 0, (1 - discounted / total) / np.maximum(1 - covered, 1e-300), 1.0)
        likely = np.where(pair > 0, model.of_pairs(pair) / total[context], backoff[context] * unigram[c.codes[first]])
        starts = np.concatenate([[0], np.cumsum(c.lengths)[:-1]])
        base = np.log10((counts + 1) / (model.total + model.distinct + 1))
        return pa.table({"doc_id": c.ids, "n_tokens": c.lengths,
                         "n_known": np.add.reduceat((counts > 0)[c.codes], starts, dtype=np.int64),
                         "base_score": np.add.reduceat(base[c.codes], starts),
                         "score": np.add.reduceat(np.log10(likely)[at], starts)})

    scored = _with_answers(chunks, found | {"contexts": contexts}, score, f"doc_id {id_type}, {SCORES}")
    known = F.col("score") if word_stats[0] else F.lit(None).cast("double")
    return scored.select("doc_id", "n_tokens", "n_known", F.lit(int(word_stats[0])).cast("long").alias("train_tokens"),
                         "base_score", known.alias("score"))
