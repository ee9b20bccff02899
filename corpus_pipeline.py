"""Prepare a document corpus for training: the stages in order, and a runner.

Each stage takes the session, the documents that the stage before kept, and the folder
with the other tables.  All stages but the last return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerflow.llm import decontamination, jobs, sharding, simhash_dedup, source_mixing, toxicity
from tickerflow.session import fresh_path
from tickerflow.sources.tables import table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Without the documents that the toxicity model rejects."""
    return toxicity.remove_toxic(docs, jobs.toxicity_model(spark, data_dir, docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return simhash_dedup.keep_one_of_each_group(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Without the documents that repeat benchmark passages."""
    return decontamination.remove_contaminated(docs, spark.read.parquet(table_path(data_dir, "benchmark")))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """A sample with the target shares of sources, languages and topics."""
    return source_mixing.sample_mix(docs, jobs.mix_margins(docs), jobs.MIX_TARGETS)


def cut_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, each with its shard and its position in it."""
    return sharding.shard_by_bytes(docs, n_shards=8)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("source_mix", mix_sources),
    ("sharding", cut_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents, each written to the shared storage folder and read again."""
    docs = jobs.read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = fresh_path(spark, f"corpus_{name}")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
