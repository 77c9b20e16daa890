"""A corpus pipeline: from raw documents to shuffled shards of a training mix.

Each stage takes (spark, docs, folder) and returns the documents for the next one;
``folder`` holds the other tables. All but the last keep the columns of ``documents``. Null ids and sources
are allowed, repeated rows are judged alike, and an empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline import workspace
from sightline.llm import decontamination, language, mixing, near_duplicates, sharding


def keep_clear_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents of which one language makes up half or more; null texts and those without a letter have none."""
    labelled = docs.select("lang", F.col("text").cast("binary").alias("text"))
    return language.keep_languages(docs, labelled)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    return near_duplicates.drop_near_duplicates(docs, workspace.new_run_dir(spark, "near_duplicates"))


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their targets; sort them by training time."""
    return mixing.mix_documents(docs)


def deal_into_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Give every document its place in eight shuffled shards."""
    return sharding.shard_documents(docs)


STAGES = [
    ("language", keep_clear_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_documents),
    ("mixing", mix_sources),
    ("sharding", deal_into_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written to the shared work folder and read again."""
    work = workspace.new_run_dir(spark, "corpus_pipeline")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = workspace.materialize(stage(spark, docs, folder), f"{work}/{name}")
    return docs
