"""Streaming daily series and weekly means over a stream of log rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratocast.functions.time import week_ending
from stratocast.operators.series import first_reading_per_day
from stratocast.schemas import OBSERVATION_COLUMNS, OBSERVATIONS_SCHEMA
from stratocast.streaming.runner import append_updates, batch_number, compaction_folder, drain_foreach_batch, latest_per_key, rows_since_compaction


# Batches between two compactions of a daily-candidate table.
COMPACT_EVERY = 20

_CANDIDATE_SCHEMA = T.StructType([*OBSERVATIONS_SCHEMA.fields, T.StructField("_batch", T.LongType())])


def append_daily_candidates(batch: DataFrame, candidates_path: str, epoch_id: int = 0, compact_every: int = COMPACT_EVERY) -> None:
    """Append the batch's earliest run per (location, date) as candidates, tagged with the batch id.

    The earliest run of a day over all batches is the earliest of the
    per-batch earliest runs, so reading the candidates back through the same
    reduction gives the daily series of everything seen, whatever the arrival
    order. A replayed batch appends equal rows, which the reduction absorbs.
    """
    spark = batch.sparkSession
    number = batch_number(spark, candidates_path, epoch_id)
    daily = first_reading_per_day(batch.select(*OBSERVATION_COLUMNS))
    daily.withColumn("_batch", F.lit(number).cast("bigint")).write.mode("append").parquet(candidates_path)
    # Compacting now and then keeps each later read to a bounded tail.
    if compact_every and number > 0 and number % compact_every == 0:
        compact_daily_candidates(spark, candidates_path, number)


def read_daily_series(spark: SparkSession, candidates_path: str, locations: DataFrame | None = None) -> DataFrame:
    """The daily series of everything streamed so far, reduced from the newest compaction and later candidates.

    With ``locations``, only theirs is reduced.
    """
    rows = rows_since_compaction(spark, candidates_path, _CANDIDATE_SCHEMA)
    if rows is None:
        return spark.createDataFrame([], OBSERVATIONS_SCHEMA)
    if locations is not None:
        rows = rows.join(locations, "location", "left_semi")
    return first_reading_per_day(rows.select(*OBSERVATION_COLUMNS))


def compact_daily_candidates(spark: SparkSession, candidates_path: str, upto: int) -> None:
    """Write the daily series of batches up to ``upto`` as a compaction later reads start from."""
    rows = rows_since_compaction(spark, candidates_path, _CANDIDATE_SCHEMA)
    if rows is None:
        return
    daily = first_reading_per_day(rows.where(F.col("_batch") <= upto).select(*OBSERVATION_COLUMNS))
    daily.withColumn("_batch", F.lit(upto).cast("bigint")).write.mode("errorifexists").parquet(compaction_folder(candidates_path, upto))


def stream_daily_series(observation_stream: DataFrame, candidates_path: str, checkpoint: str, compact_every: int = COMPACT_EVERY) -> None:
    """Maintain the one-reading-per-day series as log rows stream in, late rows included."""

    def handle(batch: DataFrame, epoch_id: int) -> None:
        append_daily_candidates(batch, candidates_path, epoch_id, compact_every)

    drain_foreach_batch(observation_stream, handle, checkpoint)


def stream_weekly_means(observation_stream: DataFrame, updates_path: str, checkpoint: str) -> None:
    """Weekly mean temperatures kept current by a stateful sum and count per (location, week).

    No watermark closes a week, so a row arriving days late still updates its
    own week; the state holds one small row per location and week.
    """
    sums = (
        observation_stream.where(F.col("temperature_c").isNotNull())
        .groupBy("location", week_ending(F.col("date")).alias("week_ending"))
        .agg(F.sum("temperature_c").alias("_sum"), F.count(F.lit(1)).alias("_n"))
    )
    drain_foreach_batch(sums, append_updates(updates_path), checkpoint, output_mode="update")


def read_weekly_means(spark: SparkSession, updates_path: str) -> DataFrame:
    """Current weekly means kept by ``stream_weekly_means``."""
    latest = latest_per_key(spark, updates_path, ["location", "week_ending"], "location string, week_ending date, _sum double, _n bigint")
    return latest.select("location", "week_ending", (F.col("_sum") / F.col("_n")).alias("temperature_c"))
