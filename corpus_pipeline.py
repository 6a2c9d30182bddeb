"""Preparing a document corpus for language-model training, stage by stage.

Each stage takes all documents that the one before it has kept.  Its result is
written as Parquet and read again, so a lost executor costs one stage's work at
most, and no stage plans over the whole history.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from riskframe.llm import decontamination, jaccard_join, language, mixing, sharding
from riskframe.session import ensure_checkpoint_dir


def known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents whose language can't be told."""
    return language.in_known_language(docs)


def near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return jaccard_join.keep_one_of_each(docs)


def benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that hold a good part of benchmark text."""
    return decontamination.remove_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def source_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeats or leaves out documents so that sources reach their target shares."""
    return mixing.mixed_documents(docs)


def shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Gives each document its shard and its place there."""
    return sharding.shard_documents(docs)


STAGES = [
    ("language", known_languages),
    ("near copies", near_copies),
    ("benchmark passages", benchmark_passages),
    ("source mix", source_mix),
    ("shards", shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the documents table; stage results stay in the session's checkpoint folder."""
    folder = f"{ensure_checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
