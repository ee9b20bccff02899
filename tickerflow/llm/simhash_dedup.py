"""Near-duplicate groups from SimHash fingerprints, compared bit-sliced.

A fingerprint has 64 bits; each is 1 when over half of the document's word shingles have
it set in their XXH64 hash.  Documents link when their fingerprints differ in at most
``radius`` bits, and a group is everything reachable over links.

Finding links without comparing all pairs:
  * The 64 bits are cut into ``radius + 2`` blocks.  Two linked fingerprints agree on at
    least two of them, so each distinct fingerprint is filed under every pair of blocks.
  * Inside a file, fingerprints are stored as vertical bit planes: word ``j`` of plane
    ``p`` holds bit ``p`` of 64 fingerprints.  Distances to one fingerprint are summed for
    64 others at a time by carry-save counters that overflow beyond the radius, and
    64 others are dropped once all of them have overflowed.
  * A file of over ``max_file`` fingerprints is linked exactly without comparisons: two
    fingerprints within 2 bits share a value at most 1 flipped bit away from either, and
    only 65 fingerprints can share such a value.
Exact copies collapse into one fingerprint first, so thousands of copies cost one entry.

Null and empty texts have no words and get fingerprint zero, which links like any other.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerflow._shipping import ship_by_value
from tickerflow.operators.graph import connected_components
from tickerflow.session import storage_root

ship_by_value()

SEED = 42


def fingerprint(text: bytes | None, shingle_words: int = 3) -> int:
    """The unsigned 64-bit fingerprint of a UTF-8 text; A-Z count as lower case."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    if len(words) > shingle_words:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    else:
        shingles = [b" ".join(words)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(s, SEED) for s in shingles], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 65_536):
        part = hashes[at:at + 65_536].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and ``fp`` (the fingerprint as a signed long) of every row."""
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("binary").alias("text"))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            fps = np.array([fingerprint(t.as_py(), shingle_words) for t in b.column(1)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(fps.view(np.int64))], ["doc_id", "fp"])

    return rows.mapInArrow(hashed, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, fp long")


def links_within(fps: np.ndarray, radius: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each position, the later positions whose fingerprints differ in at most ``radius`` bits."""
    n = len(fps)
    bits = np.unpackbits(fps.astype("<u8").view(np.uint8).reshape(n, 8), axis=1, bitorder="little")
    padded = np.zeros((64, -(-n // 64) * 64), dtype=np.uint8)
    padded[:, :n] = bits.T
    planes = np.packbits(padded, axis=1, bitorder="little").view("<u8")
    full = np.uint64(2**64 - 1)
    width = max(1, radius.bit_length())
    start = 2**width - (radius + 1)  # so that difference number radius + 1 overflows the counter
    blocks = planes.shape[1]
    for i in range(n - 1):
        at = np.arange(i // 64, blocks)  # words that still hold a fingerprint within the radius
        counters = [np.full(len(at), full if start >> k & 1 else 0, dtype=np.uint64) for k in range(width)]
        over = np.zeros(len(at), dtype=np.uint64)
        over[0] = np.uint64((2 << i % 64) - 1)  # the fingerprint itself and earlier ones
        if n % 64:
            over[-1] |= np.uint64(2**64 - 2**(n % 64))  # no fingerprints there
        for p in range(64):
            carry = planes[p, at] ^ full if bits[i, p] else planes[p, at]
            for counter in counters:
                carry, counter[:] = counter & carry, counter ^ carry
            over |= carry
            if p % 8 == 7 and (done := over == full).any():
                at, over, counters = at[~done], over[~done], [c[~done] for c in counters]
                if not len(at):
                    break
        else:
            near = np.flatnonzero(np.unpackbits((~over).view(np.uint8), bitorder="little"))
            yield i, at[near // 64] * 64 + near % 64


def _file_links(fps: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links that join the same groups as all links of one file, at most one for each fingerprint."""
    root = list(range(len(fps)))

    def find(x: int) -> int:
        while root[x] != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    for i, near in links_within(fps, radius):
        for j in near:
            a, b = find(i), find(int(j))
            root[max(a, b)] = min(a, b)
    return [(int(fps[find(i)]), int(fps[i])) for i in range(len(fps)) if find(i) != i]


def fingerprint_links(distinct: DataFrame, radius: int = 2, max_file: int = 4096) -> DataFrame:
    """Links (``root``, ``v``) that connect all distinct ``fp`` within ``radius`` bits (2 at most) of each other."""
    if not 0 <= radius <= 2:
        raise ValueError("radius must be 0, 1 or 2")
    edges = np.linspace(0, 64, radius + 3).astype(int)
    masks = [sum(1 << b for b in range(lo, hi)) for lo, hi in zip(edges, edges[1:])]
    pairs = [a | b for a, b in combinations(masks, 2)]
    signed = lambda x: x - 2**64 if x >= 2**63 else x
    filed = distinct.select("fp", F.explode(F.array(*[
        F.struct(F.lit(k).alias("file"), F.col("fp").bitwiseAND(F.lit(signed(m))).alias("key"))
        for k, m in enumerate(pairs)])).alias("f")).select("fp", "f.*")
    shared = filed.groupBy("file", "key").agg(F.count("*").alias("n")).where("n > 1")
    filed = filed.join(shared, ["file", "key"]).checkpoint()

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = [x for fps in b.column(0) for x in _file_links(np.array(fps.as_py(), dtype=np.int64), radius)]
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in found], pa.int64()) for i in (0, 1)],
                                             ["root", "v"])

    small = (filed.where(F.col("n") <= max_file).groupBy("file", "key").agg(F.collect_list("fp").alias("fps"))
             .select("fps").mapInArrow(compared, "root long, v long"))
    flips = F.array(F.col("fp"), *[F.col("fp").bitwiseXOR(F.lit(signed(1 << b))) for b in range(64)])
    reach = flips if radius == 2 else F.array(F.col("fp"))
    large = (filed.where(F.col("n") > max_file).select("fp").distinct()
             .select("fp", F.explode(reach).alias("near"))
             .groupBy("near").agg(F.collect_list("fp").alias("fps")).where(F.size("fps") > 1)
             .select(F.array_min("fps").alias("root"), F.explode("fps").alias("v")).where("root != v"))
    if radius == 1:  # a flipped bit leads to the other fingerprint itself
        large = (filed.where(F.col("n") > max_file).select("fp").distinct()
                 .select("fp", F.explode(flips).alias("near")).where("near > fp")
                 .join(distinct.withColumnRenamed("fp", "near"), "near").select(F.col("fp").alias("root"),
                                                                                F.col("near").alias("v")))
    return small.unionByName(large).distinct()


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 3,
                          radius: int = 2) -> DataFrame:
    """Per row: ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id``, the group's smallest id."""
    storage_root(docs.sparkSession)
    rows = fingerprints(docs, doc_id, text, shingle_words).checkpoint()
    first = rows.groupBy("fp").agg(F.min("doc_id").alias("first_id")).checkpoint()
    links = fingerprint_links(first.select("fp"), radius).checkpoint()
    linked = links.select(F.explode(F.array("root", "v")).alias("v")).distinct()
    labels = connected_components(linked, links).select(F.col("v").alias("fp"), "label")
    grouped = first.join(labels, "fp", "left").withColumn("label", F.coalesce("label", "fp"))
    smallest = grouped.groupBy("label").agg(F.min("first_id").alias("component_id"))
    by_fp = grouped.join(smallest, "label").select("fp", "component_id")
    return (rows.join(by_fp, "fp")
            .select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"))


def keep_one_of_each_group(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 3,
                           radius: int = 2) -> DataFrame:
    """``docs`` with one row of each group: that of the smallest id, then text hash; rows without an id come last."""
    key = F.struct(F.col(doc_id).isNull().alias("no_id"), F.col(doc_id).alias("id"), F.xxhash64(text).alias("hash"))
    keyed = docs.withColumn("_key", key)
    groups = near_duplicate_groups(keyed, "_key", text, shingle_words, radius)
    kept = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("_key")).distinct()
    return keyed.join(kept, "_key", "left_semi").dropDuplicates(["_key"]).select(*docs.columns)
