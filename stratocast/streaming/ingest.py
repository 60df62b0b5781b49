"""Streaming ingest of landed payloads and streaming reports over them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratocast.functions.payload import CODE_KEY, CURRENT_KEYS, current_reading
from stratocast.functions.conditions import decode_conditions
from stratocast.functions.time import utc_date
from stratocast.operators import payloads as pay
from stratocast.sources.storage import exists
from stratocast.streaming.runner import append_updates, drain_foreach_batch, latest_per_key

LANDED_SCHEMA = "payload_id bigint, date date, time_utc string, location string, temperature_c double, feels_like_c double, humidity_pct double, wind_speed_kmh double, precipitation_mm double, day_min_c double, day_max_c double, conditions string"
REJECTS_SCHEMA = "payload_id bigint, location string, fetched_at timestamp, reason string"


def _new_only(spark: SparkSession, batch: DataFrame, sink: str, date_col: str) -> DataFrame:
    """Rows of ``batch`` whose ``payload_id`` is not yet in ``sink``.

    Copies of a payload share its fetch instant, so only sink rows within the
    batch's date range can match; that range filter reaches the Parquet scan
    and skips older files by their statistics.
    """
    if not exists(spark, sink):
        return batch
    bounds = batch.agg(F.min(date_col).alias("lo"), F.max(date_col).alias("hi")).first()
    if bounds["lo"] is None:
        return batch
    seen = (
        spark.read.parquet(sink)
        .where(F.col(date_col).between(F.lit(bounds["lo"]), F.lit(bounds["hi"])))
        .select("payload_id")
    )
    return batch.join(seen, "payload_id", "left_anti")


def _append_rejects(classified: DataFrame, rejects_path: str) -> None:
    """Set aside the rejected ones of ``classified`` rows, each payload id once."""
    rejected = classified.where(F.col("reason").isNotNull()).select("payload_id", "location", "fetched_at", "reason")
    rejected = rejected.distinct().withColumn("date", utc_date(F.col("fetched_at")))
    _new_only(classified.sparkSession, rejected, rejects_path, "date").write.mode("append").parquet(rejects_path)


def stream_ingest(payload_stream: DataFrame, landed_path: str, rejects_path: str, checkpoint: str) -> None:
    """Append every newly landed payload once: accepted rows to the log, rejects aside with a reason.

    The landed log holds ``payload_id`` and the 11 observation columns; a
    payload id is appended once even when its copy arrives in a later batch,
    and a replayed batch appends nothing new.
    """

    def handle(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        # Only the narrow flattened rows are kept between the two writes, not the bodies.
        flat = pay.drop_copies(pay.flatten(pay.with_parsed(batch), keep=["fetched_at", "reason"])).persist()
        accepted = flat.where(F.col("reason").isNull()).select(*pay.FLAT_COLUMNS)
        _new_only(spark, accepted, landed_path, "date").write.mode("append").parquet(landed_path)
        _append_rejects(flat, rejects_path)
        flat.unpersist()

    drain_foreach_batch(payload_stream, handle, checkpoint)


def read_landed(spark: SparkSession, landed_path: str) -> DataFrame:
    """Rows appended by ``stream_ingest``; empty before its first batch."""
    if not exists(spark, landed_path):
        return spark.createDataFrame([], LANDED_SCHEMA)
    return spark.read.schema(LANDED_SCHEMA).parquet(landed_path)


def read_rejects(spark: SparkSession, rejects_path: str) -> DataFrame:
    """Rejects set aside by ``stream_ingest``; empty before its first batch."""
    if not exists(spark, rejects_path):
        return spark.createDataFrame([], REJECTS_SCHEMA)
    return spark.read.parquet(rejects_path).select("payload_id", "location", "fetched_at", "reason")


def stream_reject_counts(payload_stream: DataFrame, rejects_path: str, checkpoint: str) -> None:
    """Set rejects aside as they land, each payload id once, for ``read_reject_counts`` to count.

    Known ids are looked up in the stored rejects of the batch's dates, so no
    state grows with the stream.
    """

    def handle(batch: DataFrame, epoch_id: int) -> None:
        _append_rejects(pay.with_parsed(batch), rejects_path)

    drain_foreach_batch(payload_stream, handle, checkpoint)


def read_reject_counts(spark: SparkSession, rejects_path: str) -> DataFrame:
    """Rejected payload ids per location and reason among the rejects set aside so far."""
    return read_rejects(spark, rejects_path).groupBy("location", "reason").agg(F.count(F.lit(1)).alias("rejects"))


def stream_latest_reading(payload_stream: DataFrame, updates_path: str, checkpoint: str) -> None:
    """Keep each location's accepted reading with the greatest fetch instant (ties: greater id).

    A stateful ``max`` over a struct led by the fetch instant and id; arrival
    order never decides, and copies are equal rows.
    """
    parsed = pay.with_parsed(payload_stream).where(F.col("reason").isNull())
    v = F.col("_v")
    latest = parsed.groupBy("location").agg(
        F.max(
            F.struct(
                "fetched_at",
                "payload_id",
                current_reading(v, CURRENT_KEYS["temperature_c"]).alias("temperature_c"),
                decode_conditions(current_reading(v, CODE_KEY, "int")).alias("conditions"),
            )
        ).alias("_latest")
    )
    rows = latest.select("location", "_latest.fetched_at", "_latest.temperature_c", "_latest.conditions")
    drain_foreach_batch(rows, append_updates(updates_path), checkpoint, output_mode="update")


def read_latest_reading(spark: SparkSession, updates_path: str) -> DataFrame:
    """Current latest readings kept by ``stream_latest_reading``."""
    return latest_per_key(spark, updates_path, ["location"], "location string, fetched_at timestamp, temperature_c double, conditions string")
