"""Jobs over the text, page and vector tables of a data folder.

Each takes the session and the folder and returns one result row per document, page or
neighbour, with production parameters and over whole tables and texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerflow.llm import (decontamination, exact_search, fill_in_middle, html_content, katz_model, secret_scan, sharding,
                            simhash_dedup, source_mixing, token_alignment, toxicity, vector_search)
from tickerflow.plans.staging import stage
from tickerflow.session import storage_root
from tickerflow.sources.tables import table_path

#: Exponents on the observed shares: large sources, languages and topics give way a little to small ones.
MIX_TARGETS = {"source": 0.9, "lang": 0.9, "topic": 0.9}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    storage_root(spark)  # registers the shared checkpoint folder
    return spark.read.parquet(table_path(data_dir, name))


def crc_remainder(doc_id: Column, divisor: int) -> Column:
    """A stable split of documents into folds by the CRC-32 of their id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % divisor


def topic(text: Column) -> Column:
    """A coarse topic by what a text contains."""
    return (F.when(text.rlike(r"(?i)\b(licen[sc]e|copyright)\b"), "licensing")
            .when(text.rlike(r"(?i)\b(password|token|secret|api_?key)\b"), "credentials")
            .when(text.rlike(r"[\w.]+@[\w.]+\.\w"), "contacts").otherwise("prose"))


def mix_margins(docs: DataFrame) -> dict[str, Column]:
    return {"source": docs["source"], "lang": docs["lang"], "topic": topic(docs["text"])}


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 nearest vectors of every hundredth vector."""
    vectors = read_table(spark, data_dir, "embeddings")
    return vector_search.nearest(vectors, vectors.where(F.col("vec_id") % 100 == 0), k=10)


def toxicity_model(spark: SparkSession, data_dir: str, docs: DataFrame) -> toxicity.ToxicityModel:
    """Fitted on the labelled ``docs`` outside the held-out third."""
    labels = read_table(spark, data_dir, "labels").select("doc_id", "toxic")
    training = docs.where(crc_remainder(F.col("doc_id"), 3) != 1).select("doc_id", "text")
    return toxicity.fit(training.join(labels, "doc_id"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, with its toxic passages."""
    docs = read_table(spark, data_dir, "documents")
    scored = toxicity.score_texts(docs.select("doc_id", "text"), toxicity_model(spark, data_dir, docs))
    return scored.select("doc_id", (crc_remainder(F.col("doc_id"), 3) == 1).alias("held_out"), "score", "predicted",
                         "toxic_passages")


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = read_table(spark, data_dir, "pages")
    found = html_content.extract_main_text(pages, html_content.fit_weights(pages))
    return found.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that repeat a benchmark passage, and the items they come from."""
    found = decontamination.contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
                        decontamination.is_contaminated().alias("contaminated"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sampling probability and draw of every document for the target mix."""
    docs = read_table(spark, data_dir, "documents")
    return (source_mixing.mixing_probabilities(docs, mix_margins(docs), MIX_TARGETS).select("doc_id", "mix.*"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and position of every document in eight shards of nearly equal bytes."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", sharding.byte_size(F.col("text")).alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"))
    return (sharding.shard_by_bytes(docs, n_shards=8)
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                    F.lit(None).cast("int").alias("grown_shard")))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and positions of the secrets in every document."""
    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"),
                                                                     s["end"].cast("string"))), ",")

    found = secret_scan.find_secrets(read_table(spark, data_dir, "documents"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    base = F.filter("spans", lambda s: s["kind"] != "novel")
    return found.select("doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"),
                        count("hex").alias("n_hex"), F.sha2(joined(base).cast("binary"), 256).alias("base_sha256"),
                        joined(F.col("spans")).alias("spans"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document under a backoff model of six sevenths of them."""
    held_out = crc_remainder(F.col("doc_id"), 7) == 2
    found = katz_model.score_texts(read_table(spark, data_dir, "documents"), ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score",
                        "score")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash_dedup.near_duplicate_groups(read_table(spark, data_dir, "documents"))


def middle_filling_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How every document is rearranged for fill-in-the-middle training, with checksums of both texts."""
    made = fill_in_middle.fill_in_middle(read_table(spark, data_dir, "documents"))
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                       digest(F.col("output")).alias("output_sha256"),
                       digest(fill_in_middle.restored(F.col("output"), F.col("form"))).alias("restored_sha256"))


def highest_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 vectors with the highest inner product for every fiftieth vector, in steps of 1/256."""
    finite = lambda x: ~F.isnan(x) & (F.abs(x) < float("inf"))
    scaled = F.transform(F.col("embedding").cast("array<double>"), lambda x: F.when(finite(x), F.floor(x * 256)))
    vectors = read_table(spark, data_dir, "embeddings").withColumn("embedding", scaled)
    return exact_search.top_products(vectors, vectors.where(F.col("vec_id") % 50 == 0), k=5)


def tokenizer_links(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and of a sentence-piece tokenizer line up in every document.

    ``tokenizers`` is the folder with both vocabularies, by default the one TOKENIZER_DIR names.
    """
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    pair = token_alignment.TokenizerPair.from_files(f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")
    aligned = token_alignment.align(read_table(spark, data_dir, "documents"), pair, digest=True)
    stored = stage(spark, aligned.withColumnRenamed("groups", "groups_sha256"), "token_links")
    return token_alignment.rate_links(stored, token_alignment.link_counts(stored)).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
