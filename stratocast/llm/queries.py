"""The text operators applied to whole tables, one function of ``(spark, tables_dir)`` per job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratocast.llm import decontamination, licenses, manifest, mixing, near_dups, nearest, pii, quality, secrets, sharding, toxicity, whitening
from stratocast.llm.frames import materialize, read


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, by a model that never saw the held-out fifth of the labels."""
    documents = read(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5 == 0
    labels = read(spark, tables_dir, "labels").filter(~held_out).select("doc_id", "toxic")
    model = toxicity.fit(documents.join(labels, "doc_id"))
    scored = toxicity.score_toxicity(documents, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document, in plain sight and under encodings."""
    documents = read(spark, tables_dir, "documents").select("doc_id", "text")
    return secrets.scan_secrets(documents).drop("text", "secrets")


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document."""
    documents = read(spark, tables_dir, "documents").select("doc_id", "text")
    return pii.find_personal_data(documents).drop("text", "personal")


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures of every document and whether its group's cutoffs keep it."""
    documents = read(spark, tables_dir, "documents").select("doc_id", "text", "lang", "source")
    measured = materialize(quality.measure(documents).drop("text"), "quality-measures")
    return quality.judge(measured, quality.thresholds(measured)).drop("lang", "source")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the group of near copies it belongs to."""
    return near_dups.near_duplicates(read(spark, tables_dir, "documents"))


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License phrases and notices in every document."""
    documents = read(spark, tables_dir, "documents").select("doc_id", "text")
    return licenses.scan_licenses(documents).drop("text", "notices")


def shard_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard and slot of every document, with size and checksum for the writer to verify."""
    text = F.coalesce("text", F.lit(""))
    digests = read(spark, tables_dir, "documents").select(
        "doc_id", "source", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return sharding.stratified_shards(digests).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item."""
    return decontamination.leaked_items(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The words that the training mix takes from every document."""
    documents = read(spark, tables_dir, "documents").select("doc_id", "source", mixing.count_words().alias("words"))
    mixed = mixing.mix(documents, size=F.col("words"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def change_proofs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in a manifest by language, and whether a copy that lost its capitals is told from the original.

    The copies of a third of the documents, chosen by their ids, have A-Z lower-cased.
    """
    documents = read(spark, tables_dir, "documents")
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    row = lambda text: manifest.row_digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text)
    altered = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    lower = F.translate("text", capitals, capitals.lower())
    leaves = documents.select(
        F.col("lang").alias("group"), F.col("doc_id").alias("id"), row(F.col("text")).alias("leaf"), F.when(altered, row(lower)).alias("changed")
    )
    return manifest.with_proofs(leaves).withColumnRenamed("id", "doc_id")


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding's coordinates along the corpus's leading directions, each of variance 1."""
    return whitening.whitened(read(spark, tables_dir, "embeddings"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    embeddings = read(spark, tables_dir, "embeddings")
    return nearest.nearest(embeddings, embeddings.filter("vec_id % 100 = 0"))
