"""Running a stream that drains the available input and stops, and its append-only update tables."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratocast.sources.storage import exists, list_children, make_folder


def drain_foreach_batch(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str, output_mode: str = "append") -> None:
    """Run ``handler`` on every micro-batch of the available input, then stop.

    Blocks until the stream has processed everything that was available when
    it started; errors inside a batch fail the call.
    """
    query = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def batch_number(spark: SparkSession, updates_path: str, epoch_id: int) -> int:
    """The batch's place among all batches written to an update table.

    A new checkpoint counts its batches from 0 again. Each stream therefore
    starts after the newest batch that the table held when the stream first
    wrote to it, which a folder beside the table records.
    """
    stream = spark.sparkContext.getLocalProperty("sql.streaming.queryId") or "unnamed"
    root = f"{updates_path.rstrip('/')}_streams"
    for name in list_children(spark, root):
        known, _, start = name.partition("@")
        if known == stream:
            return int(start) + epoch_id
    rows = rows_since_compaction(spark, updates_path)
    newest = rows.agg(F.max("_batch")).first()[0] if rows is not None else None
    start = 0 if newest is None else int(newest) + 1
    make_folder(spark, f"{root}/{stream}@{start}")
    return start + epoch_id


def newest_compaction(spark: SparkSession, updates_path: str) -> tuple[int, str] | None:
    """The newest complete compaction of an update table: (last batch it covers, its folder)."""
    root = f"{updates_path.rstrip('/')}_compacted"
    best = None
    for name in list_children(spark, root):
        if name.startswith("upto-") and exists(spark, f"{root}/{name}/_SUCCESS"):
            upto = int(name.split("-")[1])
            if best is None or upto > best[0]:
                best = (upto, f"{root}/{name}")
    return best


def rows_since_compaction(spark: SparkSession, updates_path: str, schema=None) -> DataFrame | None:
    """Rows still relevant to readers: the newest compaction plus the batches after it."""
    base = newest_compaction(spark, updates_path)
    reader = spark.read.schema(schema) if schema else spark.read
    rows = reader.parquet(updates_path) if exists(spark, updates_path) else None
    if base is None:
        return rows
    compacted = reader.parquet(base[1])
    if rows is None:
        return compacted
    return compacted.unionByName(rows.where(F.col("_batch") > base[0]))


def latest_per_key(spark: SparkSession, updates_path: str, keys: list[str], schema: str) -> DataFrame:
    """Per key, the row written by the newest batch; a replayed batch wrote equal rows.

    Starts from the newest compaction, if any, so only batches after it are
    scanned; each batch's files hold one batch id, so Parquet statistics
    skip the older ones.
    """
    rows = rows_since_compaction(spark, updates_path)
    if rows is None:
        return spark.createDataFrame([], schema)
    w = Window.partitionBy(*keys).orderBy(F.col("_batch").desc())
    return rows.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn", "_batch")


def compact_updates(spark: SparkSession, updates_path: str, keys: list[str]) -> int | None:
    """Write the latest row per key, up to the newest batch, as a new complete compaction.

    Returns the last batch it covers (None when there is nothing to compact).
    Nothing is removed: older files stay, and readers skip them.
    """
    rows = rows_since_compaction(spark, updates_path)
    if rows is None:
        return None
    upto = rows.agg(F.max("_batch")).first()[0]
    if upto is None:
        return None
    w = Window.partitionBy(*keys).orderBy(F.col("_batch").desc())
    latest = rows.where(F.col("_batch") <= upto).withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")
    latest.write.mode("errorifexists").parquet(compaction_folder(updates_path, upto))
    return int(upto)


def compaction_folder(updates_path: str, upto: int) -> str:
    """A new folder for a compaction covering batches up to ``upto``."""
    return f"{updates_path.rstrip('/')}_compacted/upto-{upto:010d}-{uuid.uuid4().hex[:12]}"


def append_updates(path: str):
    """A batch handler appending each batch's changed rows to ``path``, tagged with the batch id."""

    def handle(batch: DataFrame, epoch_id: int) -> None:
        number = batch_number(batch.sparkSession, path, epoch_id)
        batch.withColumn("_batch", F.lit(number).cast("bigint")).write.mode("append").parquet(path)

    return handle
