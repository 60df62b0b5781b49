"""Upkeep of a long-kept log and ledger: mending the ledger and retiring places.

Every step writes to a folder of its own and is skipped if an earlier, stopped attempt finished it. So a repeated run neither loses
rows nor sets any aside twice. No other job may write the same log or ledger in the meantime.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stratocast.operators import ledger as led
from stratocast.plans.cycles import current_ledger
from stratocast.schemas import LEDGER_SCHEMA, OBSERVATION_COLUMNS, OBSERVATIONS_SCHEMA
from stratocast.sources import ledger_store
from stratocast.sources.storage import exists, list_children


def _finished(spark: SparkSession, step: str) -> str | None:
    """The folder of the attempt that finished ``step``, if any."""
    return next((f"{step}/{name}" for name in list_children(spark, step) if exists(spark, f"{step}/{name}/_SUCCESS")), None)


def _written(rows: DataFrame, step: str) -> DataFrame:
    """``rows`` as written in the folder ``step``, now or by an earlier attempt that finished them."""
    spark, path = rows.sparkSession, _finished(rows.sparkSession, step)
    if path is None:
        path = f"{step}/{uuid.uuid4().hex[:12]}"
        rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def _together(spark: SparkSession, steps: list[str], schema: StructType) -> DataFrame:
    """The rows that finished attempts wrote in ``steps``."""
    paths = [path for step in steps if (path := _finished(spark, step))]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def repair_ledger(starting_ledger: DataFrame, store: str) -> DataFrame:
    """Save the newest ledger of ``store`` with one row per forecast and fresh errors; returns it.

    Before the first save ``starting_ledger`` is mended. Surplus rows are set aside unchanged, see ``surplus_forecasts``.
    """
    spark = starting_ledger.sparkSession
    version = ledger_store.latest_version(spark, store) or 0
    mended, surplus = led.mended_forecasts(current_ledger(spark, store, starting_ledger))
    _written(surplus, f"{_surplus_root(store)}/of-{version}")
    return ledger_store.read_ledger(spark, store, ledger_store.save_ledger(mended, store))


def _surplus_root(store: str) -> str:
    return f"{store.rstrip('/')}/_surplus"


def surplus_forecasts(spark: SparkSession, store: str) -> DataFrame:
    """All ledger rows that repairs in ``store`` set aside."""
    root = _surplus_root(store)
    return _together(spark, [f"{root}/{name}" for name in list_children(spark, root)], LEDGER_SCHEMA)


def retire_locations(locations: DataFrame, observations: DataFrame, starting_ledger: DataFrame, out: str) -> DataFrame:
    """Move the log and ledger rows of places that are no longer registered to an archive; returns a row for each such place.

    Each run has a numbered folder under ``out``: ``places``, the archived ``log_rows`` and ``ledger_rows``, the ``kept_log`` and the
    ``report``, which is written last. The ledger without the places is a new snapshot in ``out/ledger``. A run starts from what
    the run before it kept, at first from the given tables. If nothing is to retire, log, ledger and archive stay as they are.
    """
    spark, out = locations.sparkSession, out.rstrip("/")
    log = kept_log(spark, out, observations)
    ledger = current_ledger(spark, f"{out}/ledger", starting_ledger)
    run = f"{out}/run-{len(_runs(spark, out)) + 1:06d}"
    known = log.select("location").union(ledger.select("location")).distinct()
    places = _written(known.join(locations.select("location"), "location", "left_anti"), f"{run}/places")
    readings = _written(log.join(places, "location", "left_semi").select(*OBSERVATION_COLUMNS), f"{run}/log_rows")
    forecasts = _written(ledger.join(places, "location", "left_semi").select(*ledger.columns), f"{run}/ledger_rows")
    if not places.isEmpty():
        _written(log.join(places, "location", "left_anti").select(*OBSERVATION_COLUMNS), f"{run}/kept_log")
        ledger_store.save_ledger(ledger.join(places, "location", "left_anti"), f"{out}/ledger")
    logged = readings.groupBy("location").agg(F.count(F.lit(1)).alias("readings"), F.max("date").alias("last_date"))
    made = forecasts.groupBy("location").agg(
        F.count(F.lit(1)).alias("forecasts"), F.count_if(F.col("actual_temp_c").isNull()).alias("pending")
    )
    counts = places.join(logged, "location", "left").join(made, "location", "left").fillna(0, ["readings", "forecasts", "pending"])
    return _written(counts.select("location", "readings", "last_date", "forecasts", "pending"), f"{run}/report")


def _runs(spark: SparkSession, out: str) -> list[str]:
    """Folders of the finished runs, oldest first."""
    runs = [f"{out}/{name}" for name in list_children(spark, out) if name.startswith("run-")]
    return [run for run in runs if _finished(spark, f"{run}/report")]


def kept_log(spark: SparkSession, out: str, observations: DataFrame) -> DataFrame:
    """The log as the newest finished run in ``out`` left it, or ``observations`` before any place was retired."""
    kept = [path for run in _runs(spark, out) if (path := _finished(spark, f"{run}/kept_log"))]
    return spark.read.schema(OBSERVATIONS_SCHEMA).parquet(kept[-1]) if kept else observations


def archived_rows(spark: SparkSession, out: str) -> tuple[DataFrame, DataFrame]:
    """The log rows and ledger rows of all places retired by finished runs in ``out``."""
    runs = _runs(spark, out)
    log = _together(spark, [f"{run}/log_rows" for run in runs], OBSERVATIONS_SCHEMA)
    return log, _together(spark, [f"{run}/ledger_rows" for run in runs], LEDGER_SCHEMA)
