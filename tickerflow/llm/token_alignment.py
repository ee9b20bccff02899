"""Line up the tokens of two tokenizers over the same texts.

Tokenizer A is a byte-level BPE of the tokenizers library, B a sentencepiece model with
byte fallback.  Both read a space and then the text.  Wherever a token of A and a token of
B end at the same byte, the text is cut; the tokens between two cuts form a group, and the
two tokens that end at a cut are linked.

The tokens' own bytes give their ends.  Joined they must be the text, so their sizes add up
to byte positions, also inside a character, where the spans that the libraries report are
too coarse.

No token of either tokenizer reaches past a single space between two words, so texts are
aligned word by word, and words that were met before are looked up.  Tokenizers that don't
promise this get the whole text at once.

The texts of special tokens are plain text.  A text that is null or empty, or that either
tokenizer doesn't give back byte for byte, has no tokens: its counts are 0 and its lists
and ``groups`` are empty.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Callable, Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from tokenizers import Tokenizer

from tickerflow._shipping import ship_by_value
from tickerflow.session import small_text_batches

ship_by_value()

SPACE = "▁"
#: A space between two words; what it leaves on either side is aligned on its own.
WORD_BORDER = re.compile(r"(?<=\S)\x20(?=[^\s\u180e])")
#: Words that are remembered; words that keep coming back stay when the others go.
REMEMBERED = 100_000
#: Characters that are aligned together, unless one text has more.
CHARS_AT_ONCE = 1 << 17
ALIGNED = "n_a long, n_b long, n_groups long, groups string, a_ids array<int>, b_ids array<int>"


class Aligned(NamedTuple):
    """Token counts, the groups as text, and the 32-bit ids of the linked tokens, one pair per group."""
    n_a: int
    n_b: int
    groups: str
    a_ids: bytes
    b_ids: bytes


NO_TOKENS = Aligned(0, 0, "", b"", b"")


def byte_level_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    shown = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class TokenizerPair:
    """Both tokenizers, loaded from their files' contents at first use, and the words aligned so far."""

    def __init__(self, byte_level: str, pieces: bytes):
        self.byte_level, self.pieces = byte_level, pieces
        self._loaded = None

    @classmethod
    def from_files(cls, byte_level_file: str, piece_file: str) -> TokenizerPair:
        """The ``tokenizer.json`` of tokenizer A and the model file of tokenizer B."""
        with open(byte_level_file, encoding="utf-8") as a, open(piece_file, "rb") as b:
            return cls(a.read(), b.read())

    def __reduce__(self):  # the loaded tokenizers stay behind
        return TokenizerPair, (self.byte_level, self.pieces)

    def kept_by_workers(self, spark: SparkSession) -> Callable[[], TokenizerPair]:
        """A function that gives each Python worker one pair for all its tasks.

        A pair that comes with a task's own function is loaded again for every task, and the
        earlier ones stay in memory for a while.  The broadcast value stays with the worker.
        """
        shared = spark.sparkContext.broadcast({"files": (self.byte_level, self.pieces)})

        def pair() -> TokenizerPair:
            kept = shared.value
            if "pair" not in kept:
                kept["pair"] = TokenizerPair(*kept["files"])
            return kept["pair"]

        return pair

    def load(self) -> None:
        if self._loaded:
            return
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks use the cores
        a = Tokenizer.from_str(self.byte_level)
        a.encode_special_tokens = True
        b = sentencepiece.SentencePieceProcessor()
        b.LoadFromSerializedProto(self.pieces)
        alphabet = byte_level_alphabet()
        a_bytes = [bytes(map(alphabet.get, a.id_to_token(i))) for i in range(a.get_vocab_size())]
        b_bytes = [bytes([int(b.IdToPiece(i)[3:5], 16)]) if b.IsByte(i) else b.IdToPiece(i).replace(SPACE, " ").encode()
                   for i in range(b.GetPieceSize())]
        sizes = [np.array([len(t) for t in v]) for v in (a_bytes, b_bytes)]
        split = json.loads(self.byte_level)["pre_tokenizer"] or {}
        by_word = (split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split["add_prefix_space"]
                   and a.normalizer is None
                   and not any(re.search(f"[^{SPACE}]{SPACE}", b.IdToPiece(i)) for i in range(b.GetPieceSize())))
        self._split = WORD_BORDER.split if by_word else lambda text: [text]
        self._words: dict[str, Aligned | None] = {}
        self._earlier: dict[str, Aligned | None] = {}
        # Every id as text with each of the marks that can follow it.
        marked = [[f"{i}{mark}" for mark in (",", last) for i in range(len(v))]
                  for v, last in ((a_bytes, "|"), (b_bytes, ";"))]
        self._loaded = a, b, a_bytes, b_bytes, sizes, marked

    def tokens(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray] | None:
        """Ids and byte ends of A's and B's tokens; None if either doesn't give the text back."""
        self.load()
        a, b, a_bytes, b_bytes, sizes, _ = self._loaded
        whole = f" {text}".encode()
        found = []
        for ids, token_bytes, size in ((a.encode_batch_fast([f" {text}"], add_special_tokens=False)[0].ids, a_bytes, sizes[0]),
                                       (b.encode(text), b_bytes, sizes[1])):
            if b"".join(map(token_bytes.__getitem__, ids)) != whole:
                return None
            ids = np.array(ids)
            found += [ids, np.cumsum(size[ids])]
        return tuple(found)

    def align_words(self, words: list[str]) -> list[Aligned | None]:
        """Each word aligned, None if it has no tokens.  Several words must neither begin nor end with white space."""
        found = self.tokens(" ".join(words))
        if found is None:
            return [None] if len(words) == 1 else [self.align_words([w])[0] for w in words]
        a_ids, a_ends, b_ids, b_ends = found
        _, a_cut, b_cut = np.intersect1d(a_ends, b_ends, assume_unique=True, return_indices=True)
        texts, groups = [], []
        for side, (ids, cut, marks) in enumerate(zip((a_ids, b_ids), (a_cut, b_cut), self._loaded[5])):
            marked = ids.copy()
            marked[cut] += len(marks) // 2
            texts += map(marks.__getitem__, marked.tolist())
            groups.append(2 * np.searchsorted(cut, np.arange(len(ids))) + side)
        in_order = np.argsort(np.concatenate(groups), kind="stable")
        texts = list(map(texts.__getitem__, in_order.tolist()))
        word_ends = np.cumsum(np.fromiter(map(len, map(str.encode, words)), np.int64, len(words)) + 1)
        cuts = np.searchsorted(a_ends[a_cut], word_ends, "right")  # groups up to the end of each word
        a_last, b_last = a_cut[cuts - 1] + 1, b_cut[cuts - 1] + 1

        def cut_up(parts: list | bytes, ends: np.ndarray) -> Iterator:
            return map(parts.__getitem__, map(slice, [0, *ends[:-1].tolist()], ends.tolist()))

        counts = [np.diff(last, prepend=0).tolist() for last in (a_last, b_last)]
        links = [cut_up(ids.astype(np.int32).tobytes(), 4 * cuts) for ids in (a_ids[a_cut], b_ids[b_cut])]
        return list(map(Aligned, *counts, map("".join, cut_up(texts, a_last + b_last)), *links))

    def align(self, texts: list[str]) -> list[Aligned]:
        """Every text, aligned word by word."""
        self.load()
        words, split = self._words, [self._split(t) for t in texts]
        if len(words) > REMEMBERED // 2:
            self._earlier, self._words = words, {}
            words = self._words
        unknown = set(chain.from_iterable(split)).difference(words)
        words.update((w, self._earlier[w]) for w in unknown.intersection(self._earlier))
        unknown.difference_update(words)
        # The first and the last part of a text may begin or end with white space.
        alone = {p for parts in split for p in (parts[0], parts[-1]) if p in unknown and len(self._split(f"x {p} x")) != 3}
        for some in (list(unknown - alone), *([p] for p in alone)):
            if some:
                words.update(zip(some, self.align_words(some)))
        return [self._joined(list(map(words.__getitem__, parts))) if text else NO_TOKENS
                for text, parts in zip(texts, split)]

    @staticmethod
    def _joined(found: list[Aligned | None]) -> Aligned:
        if None in found:
            return NO_TOKENS
        n_a, n_b, groups, a_ids, b_ids = zip(*found)
        return Aligned(sum(n_a), sum(n_b), "".join(groups)[:-1], b"".join(a_ids), b"".join(b_ids))


def align(docs: DataFrame, tokenizers: TokenizerPair, doc_id: str = "doc_id", text: str = "text",
          digest: bool = False) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, the counts ``n_a``, ``n_b`` and ``n_groups``, and the alignment.

    ``groups`` is ``a1,a2|b1;a3|b2,b3``: the ids of A and of B in each group.  ``a_ids``
    and ``b_ids`` hold the linked tokens, one pair per group.

    The text of ``groups`` is several times as long as the document.  With ``digest`` the
    column has its SHA-256 instead ('' without tokens), so that the text stays in the task.
    """
    small_text_batches(docs.sparkSession)
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"))
    kept_pair = tokenizers.kept_by_workers(docs.sparkSession)

    def batch(ids: pa.Array, found: list[Aligned]) -> pa.RecordBatch:
        n_a, n_b, groups, *links = zip(*found)
        if digest:
            groups = [g and hashlib.sha256(g.encode()).hexdigest() for g in groups]
        lists = [pa.ListArray.from_arrays(np.cumsum([0, *map(len, c)], dtype=np.int32) // 4,
                                          np.frombuffer(b"".join(c), np.int32)) for c in links]
        return pa.RecordBatch.from_arrays(
            [ids, pa.array(n_a, pa.int64()), pa.array(n_b, pa.int64()), lists[0].value_lengths().cast(pa.int64()),
             pa.array(groups, pa.string()), *lists], ["doc_id", "n_a", "n_b", "n_groups", "groups", "a_ids", "b_ids"])

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = kept_pair()
        for b in batches:
            texts, start, chars = [], 0, 0
            for i, t in enumerate(b.column(1), 1):
                texts.append(t.as_py() or "")
                chars += len(texts[-1])
                if chars >= CHARS_AT_ONCE or i == b.num_rows:
                    yield batch(b.column(0).slice(start, i - start), pair.align(texts))
                    texts, start, chars = [], i, 0

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(aligned, f"doc_id {kind}, {ALIGNED}")


def link_counts(aligned: DataFrame) -> DataFrame:
    """How often each pair ``(a_id, b_id)`` is linked in all texts.

    Linked tokens end at the same byte of the same text, so one ends with the other.  The
    pairs are therefore fewer than the bytes of both vocabularies, however long the corpus.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            a, other = (b.column(c).flatten().to_numpy(zero_copy_only=False).astype(np.int64) for c in (0, 1))
            pairs, n = np.unique(a << 32 | other, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pairs >> 32, pa.int32()), pa.array(pairs & 0xFFFFFFFF, pa.int32()),
                                              pa.array(n, pa.int64())], ["a_id", "b_id", "n"])

    return (aligned.select("a_ids", "b_ids").mapInArrow(counted, "a_id int, b_id int, n long")
            .groupBy("a_id", "b_id").agg(F.sum("n").alias("n")))


def rate_links(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """``aligned`` with ``n_links``, ``n_best`` and ``count_sum``.

    ``n_best`` counts the links that no other link of their B token beats in ``counts``,
    ``count_sum`` adds up the counts of all links.  ``counts`` comes from ``link_counts``,
    whose size the vocabularies bound, so every task gets the whole table.
    """
    known = counts.toPandas().to_numpy(np.int64).reshape(-1, 3)
    pairs = known[:, 0] << 32 | known[:, 1]
    known, pairs = known[np.argsort(pairs)], np.sort(pairs)
    highest = np.zeros(int(known[:, 1].max(initial=0)) + 1, np.int64)
    np.maximum.at(highest, known[:, 1], known[:, 2])
    shared = aligned.sparkSession.sparkContext.broadcast((pairs, known[:, 2], known[:, 2] == highest[known[:, 1]]))

    def rated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, n, best = shared.value
        for b in batches:
            a, other = (b.column(c).flatten().to_numpy(zero_copy_only=False).astype(np.int64) for c in ("a_ids", "b_ids"))
            sizes = b.column("a_ids").value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            place, borders = np.searchsorted(pairs, a << 32 | other), np.append(0, np.cumsum(sizes))
            sums = [np.diff(np.append(0, np.cumsum(v[place]))[borders]) for v in (best.astype(np.int64), n)]
            yield pa.RecordBatch.from_arrays([*b.columns, *(pa.array(c, pa.int64()) for c in (sizes, *sums))],
                                             [*b.schema.names, "n_links", "n_best", "count_sum"])

    schema = StructType(aligned.schema.fields + [StructField(c, LongType()) for c in ("n_links", "n_best", "count_sum")])
    return aligned.mapInArrow(rated, schema)
