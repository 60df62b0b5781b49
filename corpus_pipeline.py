"""From raw documents to training shards.

Each stage takes the rows that the one before it kept. Stages are written as Parquet and read again. A run that is given
the folder of a stopped one goes on from its last finished stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from stratocast.llm import decontamination, mixing, near_dups, quality, sharding
from stratocast.llm.frames import read
from stratocast.sources.storage import exists, list_children, work_dir


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.keep_good(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_dups.keep_one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.drop_leaks(docs, read(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the training mix takes it."""
    return mixing.take_mix(docs)


def deal_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their shard and their slot in it."""
    return sharding.stratified_shards(docs)


STAGES = [
    ("quality_rules", keep_good_texts),
    ("near_duplicates", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("source_mix", mix_sources),
    ("shards", deal_into_shards),
]


def run(spark: SparkSession, sf_dir: str, out: str | None = None) -> DataFrame:
    """All stages applied to the ``documents`` table of ``sf_dir``.

    ``out`` names a shared folder for the stages, by default a new one. Stages that an earlier run over the same tables
    finished there are read instead of computed.
    """
    out = (out or work_dir(spark, "corpus")).rstrip("/")
    docs = read(spark, sf_dir, "documents")
    for number, (name, stage) in enumerate(STAGES, 1):
        folder = f"{out}/{number}-{name}"
        finished = [run for run in list_children(spark, folder) if exists(spark, f"{folder}/{run}/_SUCCESS")]
        path = f"{folder}/{finished[0] if finished else uuid.uuid4().hex[:12]}"
        if not finished:
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
