"""Streaming scoring and forecasting: the ledger kept current as log rows stream in.

Every update starts from the newest ledger in the store, whoever saved it. A
snapshot that a run saves marks the rows which this run scored or added. Only
those are taken back and computed again, for the places that a micro-batch
touched; whatever another job scored or added stays. The ledger after the last
batch is therefore the batch job's ledger over the same input, whatever the
split or arrival order: an earliest reading that arrives late still decides,
rows already scored at the start never change, and a replayed batch adds nothing.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratocast.operators.forest import forest_forecasts, persistence_forecasts
from stratocast.operators.ledger import new_forecast_rows, pending_forecasts, score_forecasts, scored_forecasts, validate_new_rows
from stratocast.plans.cycles import Forecaster, as_date, forecast_candidates
from stratocast.schemas import LEDGER_COLUMNS, LEDGER_SCHEMA, OBSERVATIONS_SCHEMA
from stratocast.sources import ledger_store
from stratocast.sources.storage import list_children, make_folder
from stratocast.streaming.runner import drain_foreach_batch
from stratocast.streaming.series import append_daily_candidates, read_daily_series


def _first_version(spark: SparkSession, store: str, run: str) -> int:
    """The ledger version a run started from (0: none yet), fixed when the run first asks."""
    root = f"{store.rstrip('/')}/_runs/{run}"
    for name in list_children(spark, root):
        return int(name.removeprefix("from-"))
    version = ledger_store.latest_version(spark, store) or 0
    make_folder(spark, f"{root}/from-{version}")
    return version


def _with_own_rows(spark: SparkSession, store: str, version: int, first: int, run: str) -> DataFrame | None:
    """The ledger of ``version`` with ``_own`` for the rows that the run scored or added; None before its first save.

    If other jobs have saved since the run last did, its rows are found by their values: a row that another job
    changed is no longer the run's. Of equal rows as many are the run's as it had marked.
    """
    saved = ledger_store.newest_marked(spark, store, run, first)
    if saved is None:
        return None
    marked = ledger_store.read_marked(spark, store, saved, run)
    if saved == version:
        return marked
    own = marked.where("_own").groupBy(*LEDGER_COLUMNS).agg(F.count(F.lit(1)).alias("_marked")).alias("own")
    newest = ledger_store.read_ledger(spark, store, version).groupBy(*LEDGER_COLUMNS).agg(F.count(F.lit(1)).alias("_rows")).alias("newest")
    same = [F.col(f"newest.{c}").eqNullSafe(F.col(f"own.{c}")) for c in LEDGER_COLUMNS]
    copies = newest.join(own, same, "left").select("newest.*", F.coalesce("_marked", F.lit(0)).alias("_marked"))
    each = copies.select(*LEDGER_COLUMNS, "_marked", F.explode(F.sequence(F.lit(1), F.col("_rows").cast("int"))).alias("_copy"))
    return each.select(*LEDGER_COLUMNS, (F.col("_copy") <= F.col("_marked")).alias("_own"))


def _taken_back(marked: DataFrame, as_of: dt.date | None) -> DataFrame:
    """The ledger without what the run did: its forecasts gone, the rows it scored pending again."""
    rows = marked.where(~F.col("_own") | (F.col("predicted_on") != F.lit(as_of))) if as_of else marked
    undone = {c: F.when(~F.col("_own"), F.col(c)) for c in ("actual_temp_c", "abs_error_c")}
    return rows.withColumns(undone).select(*LEDGER_COLUMNS)


def _drain_into_ledger(
    observation_stream: DataFrame,
    starting_ledger: DataFrame,
    store: str,
    candidates_path: str,
    checkpoint: str,
    as_of: dt.date | None = None,
    forecaster: Forecaster | None = None,
) -> None:
    """Keep the ledger in ``store`` current; with ``as_of`` and ``forecaster``, forecast the day after too."""
    spark = observation_stream.sparkSession
    run = as_of.isoformat() if as_of else "scores"
    first = _first_version(spark, store, run)

    def update(spark: SparkSession, touched: DataFrame | None) -> None:
        newest = ledger_store.latest_version(spark, store) or 0
        marked, others = _with_own_rows(spark, store, newest, first, run), None
        if marked is None:
            touched = None  # the run's first update covers every place
            base = ledger_store.read_ledger(spark, store, newest) if newest else starting_ledger
        else:
            if touched is not None:
                others = marked.join(touched, "location", "left_anti")
                marked = marked.join(touched, "location", "left_semi")
            base = _taken_back(marked, as_of)
        daily = read_daily_series(spark, candidates_path, touched)
        if as_of:
            daily = daily.where(F.col("date") <= F.lit(as_of))
        if forecaster:  # scoring, the due test and the features all read the series
            path = f"{store.rstrip('/')}/_daily/{as_of}-{uuid.uuid4().hex[:12]}"
            daily.write.mode("errorifexists").parquet(path)
            daily = spark.read.schema(OBSERVATIONS_SCHEMA).parquet(path)
        scored = score_forecasts(pending_forecasts(base), daily).withColumn("_own", F.col("actual_temp_c").isNotNull())
        ledger = scored_forecasts(base).select(*LEDGER_COLUMNS, F.lit(False).alias("_own")).unionByName(scored)
        if forecaster:
            path = f"{store.rstrip('/')}/_new_rows/{as_of}-{uuid.uuid4().hex[:12]}"
            new_forecast_rows(forecaster(forecast_candidates(daily, ledger, as_of, log=daily)), as_of).write.mode("errorifexists").parquet(path)
            new_rows = spark.read.schema(LEDGER_SCHEMA).parquet(path)
            validate_new_rows(ledger, new_rows, [as_of + dt.timedelta(days=1)])
            ledger = ledger.unionByName(new_rows.withColumn("_own", F.lit(True)))
        if (ledger_store.latest_version(spark, store) or 0) != newest:
            return update(spark, touched)  # another job saved while this update was computed
        ledger_store.save_ledger(ledger if others is None else ledger.unionByName(others), store, marked_by=run)

    def handle(batch: DataFrame, epoch_id: int) -> None:
        append_daily_candidates(batch, candidates_path, epoch_id)
        touched = batch.select("location").distinct().persist()
        update(batch.sparkSession, touched)
        touched.unpersist()

    drain_foreach_batch(observation_stream, handle, checkpoint)
    if ledger_store.newest_marked(spark, store, run, first) is None:
        update(spark, None)  # no reading arrived, but the date may have moved on


def stream_score_forecasts(observation_stream: DataFrame, starting_ledger: DataFrame, store: str, candidates_path: str, checkpoint: str) -> None:
    """Keep a ledger scored against the daily series of the streamed log.

    ``starting_ledger`` is used where ``store`` holds no ledger yet.
    """
    _drain_into_ledger(observation_stream, starting_ledger, store, candidates_path, checkpoint)


def stream_forecast_cycle(
    observation_stream: DataFrame,
    starting_ledger: DataFrame,
    as_of,
    store: str,
    candidates_path: str,
    checkpoint: str,
    forecaster: Forecaster = forest_forecasts,
) -> None:
    """Score and forecast for ``as_of`` as readings arrive; one ledger snapshot per batch.

    Run it again with the next ``as_of``, the same store and the same
    checkpoint: that run starts from the newest saved ledger and considers
    every place, even one without a new reading. Within a run only the places
    a batch touched are refitted. Other jobs may save ledgers in between, but not
    at the very moment that this one does. ``starting_ledger`` is used where ``store``
    holds no ledger yet.
    """
    _drain_into_ledger(observation_stream, starting_ledger, store, candidates_path, checkpoint, as_date(as_of), forecaster)


def stream_persistence_cycle(observation_stream, starting_ledger, as_of, store, candidates_path, checkpoint) -> None:
    """``stream_forecast_cycle`` with persistence in place of the forest."""
    stream_forecast_cycle(observation_stream, starting_ledger, as_of, store, candidates_path, checkpoint, persistence_forecasts)
