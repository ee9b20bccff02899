"""Find and remove passages of evaluation benchmarks in training documents.

An item is cut into windows of 13 consecutive words; a shorter item is one window.  A
document word is hit when it lies inside any occurrence of any window.

The scan reads each document once and never compares documents with items directly:
  1. Every window of ``L`` words holds exactly one of the document's ``L // 2 + 1`` word
     grams that start at every ``t``-th word, with ``t = L - gram + 1``.  Only those grams
     are hashed and looked up in the hash set of the items' grams.
  2. Around each gram found, the few windows that can hold it are compared word by word
     with the items' windows, so a hash collision never counts as a hit.
The gram set is broadcast when it has at most ``MAX_BROADCAST_GRAMS`` rows; a larger one
is joined by shuffling the narrow gram rows.

Null and empty texts have no words and are never contaminated.  Repeated rows each get
their own result row.  An empty benchmark leaves every document clean.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 13
#: About 200 MB as a hash table of longs.
MAX_BROADCAST_GRAMS = 4_000_000
SEPARATOR = r"\x00-\x2F\x3A-\x60\x7B-\x7F"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(text: Column) -> Column:
    """Words in order: runs of digits, ASCII letters in lower case and non-ASCII characters."""
    parts = F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), f"[{SEPARATOR}]+")
    return F.array_remove(parts, "")


def _shape(length: int) -> tuple[int, int]:
    """Words in a gram and the step between grams for windows of ``length`` words."""
    gram = length // 2 + 1
    return gram, length - gram + 1


def _gram_key(length: int, gram: Column) -> Column:
    return F.xxhash64(F.lit(length), gram)


def item_windows(benchmark: DataFrame, item_id: str = "item_id", text: str = "text") -> DataFrame:
    """One row per distinct window: ``length``, ``window`` (its words) and ``items`` (the ids that hold it)."""
    items = (benchmark.select(F.col(item_id).cast("string").alias("item"), words(F.col(text)).alias("w"))
             .where(F.size("w") > 0)
             .withColumn("length", F.least(F.size("w"), F.lit(WINDOW))))
    starts = F.sequence(F.lit(1), F.size("w") - F.col("length") + 1)
    return (items.select("item", "length", "w", F.explode(starts).alias("s"))
            .select("item", "length", F.slice("w", F.col("s"), F.col("length")).alias("window"))
            .groupBy("length", "window").agg(F.collect_set("item").alias("items")))


def _grams_of(length: int) -> Column:
    """The grams of the word array ``w`` to look up for windows of one length, each with the words around it."""
    gram, step = _shape(length)
    starts = F.when(F.size("w") >= length, F.sequence(F.lit(0), F.size("w") - gram, F.lit(step)))

    def at(p: Column) -> Column:
        first = F.greatest(p - (step - 1), F.lit(0))
        return F.struct(F.lit(length).alias("length"), first.alias("first"),
                        _gram_key(length, F.slice("w", p + 1, gram)).alias("gram"),
                        F.slice("w", first + 1, p - first + length).alias("near"))

    return F.coalesce(F.transform(starts, at), F.array())


def window_hits(docs: DataFrame, benchmark: DataFrame, keys: list[str], text: str = "text",
                item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """Occurrences of item windows: ``keys``, ``start`` and ``stop`` (word positions) and ``items``."""
    windows = item_windows(benchmark, item_id, item_text).checkpoint()
    lengths = sorted(r["length"] for r in windows.select("length").distinct().collect())  # 13 at most
    if not lengths:
        return (docs.select(*keys).where(F.lit(False))
                .withColumns({"start": F.lit(0), "stop": F.lit(0), "items": F.array(F.lit(""))}))
    grams = None
    for length in lengths:
        gram, step = _shape(length)
        offsets = F.sequence(F.lit(1), F.lit(step))
        part = (windows.where(F.col("length") == length)
                .select(F.explode(F.transform(offsets, lambda o: _gram_key(length, F.slice("window", o, gram))))
                        .alias("gram")))
        grams = part if grams is None else grams.unionByName(part)
    grams = grams.distinct()
    if grams.count() <= MAX_BROADCAST_GRAMS:
        grams = F.broadcast(grams)
    near = (docs.select(*keys, words(F.col(text)).alias("w"))
            .select(*keys, F.explode(F.concat(*map(_grams_of, lengths))).alias("g"))
            .select(*keys, "g.*")
            .join(grams, "gram", "left_semi"))
    starts = F.sequence(F.lit(0), F.size("near") - F.col("length"))
    return (near.where(F.size("near") >= F.col("length"))
            .select(*keys, "length", "first", "near", F.explode(starts).alias("s"))
            .select(*keys, "length", (F.col("first") + F.col("s")).alias("start"),
                    F.slice("near", F.col("s") + 1, F.col("length")).alias("window"))
            .join(windows, ["length", "window"])
            .select(*keys, "start", (F.col("start") + F.col("length")).alias("stop"), "items"))


def _merge(spans: Column) -> Column:
    """Join overlapping and touching (start, stop) spans that are sorted by start."""
    kind = "array<struct<start:int,stop:int>>"

    def step(acc, x):
        last = F.element_at(acc, -1)
        return (F.when(F.size(acc) == 0, F.array(x))
                .when(x["start"] <= last["stop"],
                      F.concat(F.slice(acc, 1, F.size(acc) - 1),
                               F.array(F.struct(last["start"].alias("start"),
                                                F.greatest(last["stop"], x["stop"]).alias("stop")))))
                .otherwise(F.concat(acc, F.array(x))))

    return F.aggregate(spans, F.array().cast(kind), step)


def contamination(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text",
                  item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """Per document: its id, ``text_hash``, ``n_words``, ``n_hit``, ``spans`` (hit word ranges) and ``items``."""
    keyed = docs.select(F.col(doc_id).alias("_id"), F.xxhash64(text).alias("_hash"), F.col(text).alias("_text"))
    hits = (window_hits(keyed, benchmark, ["_id", "_hash"], "_text", item_id, item_text)
            .groupBy("_id", "_hash")
            .agg(_merge(F.sort_array(F.collect_set(F.struct("start", "stop")))).alias("spans"),
                 F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
            .withColumnsRenamed({"_id": "_hit_id", "_hash": "_hit_hash"}))
    counted = keyed.select("_id", "_hash", F.size(words(F.col("_text"))).cast("long").alias("n_words"))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["start"])
    return (counted.join(hits, F.col("_id").eqNullSafe(F.col("_hit_id")) & (F.col("_hash") == F.col("_hit_hash")),
                         "left")
            .select(F.col("_id").alias(doc_id), F.col("_hash").alias("text_hash"), "n_words",
                    F.coalesce(n_hit, F.lit(0)).alias("n_hit"),
                    F.coalesce("spans", F.array()).alias("spans"), F.coalesce("items", F.array()).alias("items")))


def is_contaminated(one_in: int = 20) -> Column:
    """True for documents with hits that cover at least one word in ``one_in``."""
    return (F.col("n_hit") > 0) & (F.col("n_hit") * one_in >= F.col("n_words"))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text",
                        spans_only: bool = False) -> DataFrame:
    """``docs`` without contaminated documents, or, with ``spans_only``, with the hit words cut from all texts.

    Columns and their order stay as they are.
    """
    found = (contamination(docs, benchmark, doc_id, text).where(F.col("n_hit") > 0)
             .select(F.col(doc_id).alias("_id"), F.col("text_hash").alias("_hash"), F.col("spans").alias("_spans"),
                     is_contaminated().alias("_bad")).dropDuplicates(["_id", "_hash"]))
    match = docs[doc_id].eqNullSafe(found["_id"]) & (F.xxhash64(docs[text]) == found["_hash"])
    if not spans_only:
        return docs.join(found.where("_bad"), match, "left_anti")
    # Each piece is a word with the separators after it; separators before the first word are a piece too.
    pieces = F.split(docs[text], f"(?<=[{SEPARATOR}])(?=[^{SEPARATOR}])")
    lead = F.when(docs[text].rlike(f"^[{SEPARATOR}]"), 1).otherwise(0)
    kept = F.filter(pieces, lambda _, i: ~F.exists("_spans", lambda s: (i - lead >= s["start"]) & (i - lead < s["stop"])))
    cut = F.when(F.col("_spans").isNull(), docs[text]).otherwise(F.array_join(kept, ""))
    return docs.join(found, match, "left").select(*[cut.alias(c) if c == text else docs[c] for c in docs.columns])
