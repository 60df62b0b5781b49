"""The pipeline's cycles: ingest landed payloads, score and forecast, rebuild trends.

A forecast run:

1. reduces the log up to ``as_of`` to one reading per location and day
   (hash-partitioned on location and date, combined map-side) and writes it
   beside the ledger snapshots, because scoring and the features both read it;
2. scores pending ledger rows against it;
3. computes features, gates and the due test on the daily series,
   partitioned by location, so only due, eligible locations reach the model;
4. runs the model per location and writes its rows once, checks their keys
   against the ledger, and saves scored ledger plus new rows as a new
   snapshot; the model is never evaluated twice.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratocast.functions.time import utc_date
from stratocast.operators import features as feat
from stratocast.operators import ledger as led
from stratocast.operators import payloads as pay
from stratocast.operators import trends
from stratocast.operators.forest import BY_DAY, forest_forecasts, persistence_forecasts
from stratocast.operators.series import first_reading_per_day
from stratocast.schemas import LEDGER_SCHEMA, OBSERVATION_COLUMNS, OBSERVATIONS_SCHEMA
from stratocast.sources import ledger_store
from stratocast.sources.log import append_observations
from stratocast.sources.storage import exists, list_children, make_folder

Forecaster = Callable[[DataFrame], DataFrame]


def as_date(value) -> dt.date:
    """A date from a date, datetime or ISO text."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def up_to(observations: DataFrame, as_of) -> DataFrame:
    """Observations dated on or before ``as_of``; the filter reaches the scan."""
    return observations.where(F.col("date") <= F.lit(as_date(as_of)))


#: Places whose forests one task fits, about half a minute's work.
LOCATIONS_PER_TASK = 100


def spread_locations(daily: DataFrame, log: DataFrame | None = None) -> DataFrame:
    """Hash-partition the daily series by location into four times the session's shuffle partitions, or more for many places.

    The feature windows and the per-location model reuse this partitioning, so
    it is the only exchange before the model. An explicit partition count is
    kept as it is by adaptive execution, which would otherwise merge these
    small-in-bytes but compute-heavy partitions into a few tasks. More partitions
    than cores keep the tasks short and the cores evenly busy. Given ``log``, stored rows
    of the same places, partitions also grow with their number, so that no task does.
    """
    partitions = 4 * int(daily.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if log is not None:
        partitions = max(partitions, log.select("location").distinct().count() // LOCATIONS_PER_TASK)
    return daily.repartition(partitions, "location")


def forecast_candidates(daily: DataFrame, ledger: DataFrame, as_of, log: DataFrame | None = None) -> DataFrame:
    """Feature rows of every location that is due and passes the gates. ``log`` is as in ``spread_locations``.

    The due test, an anti-join against ledger rows targeting ``as_of + 1``,
    runs first: features are computed per location, so dropping whole
    locations before the windows changes no value and spares their feature
    work. The gates are window aggregates over the same location partitions.
    """
    due = spread_locations(daily, log).join(led.targets_of(ledger, as_of), "location", "left_anti")
    gated = feat.with_gates(feat.with_features(due))
    return gated.where(F.col("status") == "eligible")


@dataclass
class CycleResult:
    """What one forecast run produced: the saved ledger and its accuracy reports."""

    ledger: DataFrame
    mae_by_location: DataFrame
    mae_overall: DataFrame
    new_rows: DataFrame
    version: int | None


def next_ledger(observations: DataFrame, ledger: DataFrame, as_of, forecaster: Forecaster) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Plan the scored ledger, the new rows and the extended ledger for one ``as_of``."""
    return next_ledger_from_daily(first_reading_per_day(up_to(observations, as_of)), ledger, as_of, forecaster)


def next_ledger_from_daily(
    daily: DataFrame, ledger: DataFrame, as_of, forecaster: Forecaster, log: DataFrame | None = None
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """As ``next_ledger``, from a daily series already limited to ``as_of``. ``log`` is as in ``spread_locations``."""
    scored = led.score_forecasts(ledger, daily)
    candidates = forecast_candidates(daily, scored, as_of, log)
    new_rows = led.new_forecast_rows(forecaster(candidates), as_of)
    return scored, new_rows, led.extend_ledger(scored, new_rows)


def forecast_cycle(
    observations: DataFrame,
    ledger: DataFrame,
    as_of,
    store: str,
    forecaster: Forecaster = forest_forecasts,
) -> CycleResult:
    """Score, report, forecast where due and eligible, and save the ledger as a new snapshot.

    With no observations up to ``as_of`` nothing is written. The daily series
    is written once beside the snapshots, because scoring and the features
    both read it; the returned ledger is read back from the saved snapshot.
    """
    spark = observations.sparkSession
    as_of_d = as_date(as_of)
    recent = up_to(observations, as_of_d)
    if recent.isEmpty():
        return _nothing_written(ledger)
    path = _work_path(store, f"_daily-{as_of_d.isoformat()}")
    first_reading_per_day(recent).write.mode("errorifexists").parquet(path)
    daily = spark.read.schema(OBSERVATIONS_SCHEMA).parquet(path)
    return forecast_cycle_on_daily(daily, ledger, as_of_d, store, forecaster, known_non_empty=True)


def forecast_cycle_on_daily(
    daily: DataFrame,
    ledger: DataFrame,
    as_of,
    store: str,
    forecaster: Forecaster = forest_forecasts,
    known_non_empty: bool = False,
) -> CycleResult:
    """The forecast cycle from a daily series; rows after ``as_of`` are ignored.

    The model runs once: its rows are written beside the snapshots, checked
    against the ledger's keys, then saved with the scored ledger.
    """
    as_of_d = as_date(as_of)
    daily = daily.where(F.col("date") <= F.lit(as_of_d))
    if not known_non_empty and daily.isEmpty():
        return _nothing_written(ledger)
    scored, new_rows, _ = next_ledger_from_daily(daily, ledger, as_of_d, forecaster, log=daily)
    return _save_cycle(scored, new_rows, as_of_d, store)


def _save_cycle(scored: DataFrame, new_rows: DataFrame, as_of_d: dt.date, store: str) -> CycleResult:
    """Check a run's new rows, save them with the scored ledger, and report its accuracy."""
    spark = scored.sparkSession
    path = _work_path(store, f"_new-{as_of_d.isoformat()}")
    new_rows.write.mode("errorifexists").parquet(path)
    new_rows = spark.read.schema(LEDGER_SCHEMA).parquet(path)
    led.validate_new_rows(scored, new_rows, [as_of_d + dt.timedelta(days=1)])
    version = ledger_store.save_ledger(led.extend_ledger(scored, new_rows), store)
    saved = ledger_store.read_ledger(spark, store, version)
    ledger_store.save_accuracy(led.mae_by_location(saved), led.mae_overall(saved), store, version)
    by_location, overall = ledger_store.read_accuracy(spark, store, version)
    return CycleResult(saved, by_location, overall, new_rows, version)


def _nothing_written(ledger: DataFrame) -> CycleResult:
    """The ledger as it was, when no reading up to the date gives a run anything to do."""
    return CycleResult(ledger, led.mae_by_location(ledger), led.mae_overall(ledger), ledger.limit(0), None)


def current_ledger(spark: SparkSession, store: str, starting_ledger: DataFrame) -> DataFrame:
    """The newest ledger saved in ``store``, or ``starting_ledger`` before the first save."""
    version = ledger_store.latest_version(spark, store)
    return ledger_store.read_ledger(spark, store, version) if version else starting_ledger


def _work_path(store: str, name: str) -> str:
    """A new folder beside the ledger snapshots for one run's intermediate table."""
    return f"{store.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def persistence_forecast_cycle(observations: DataFrame, ledger: DataFrame, as_of, store: str) -> CycleResult:
    """The forecast cycle with tomorrow forecast as the latest daily temperature."""
    return forecast_cycle(observations, ledger, as_of, store, forecaster=persistence_forecasts)


def replay_cycles(
    observations: DataFrame,
    ledger: DataFrame,
    start,
    end,
    store: str,
    forecaster: Forecaster = forest_forecasts,
) -> DataFrame:
    """Run the forecast cycle once per day from ``start`` to ``end``, each day reading the last saved ledger.

    Every day's ledger is a snapshot in ``store``; the day a snapshot was made
    for is recorded in a marker folder, so a stopped replay resumes after the
    last finished day and reaches the same final ledger.

    A day's earliest reading depends only on that day's runs, so the daily
    series up to ``end`` is written once beside the snapshots and each day
    reads it filtered to its ``as_of``, instead of reducing the raw log again.
    What a day forecasts depends on the log alone, so all days' forecasts that the
    ledger lacks are made in one job; each day adds those still due in the ledger
    it reads. After a first day only newer readings can score a forecast.
    """
    spark = observations.sparkSession
    start_d, end_d = as_date(start), as_date(end)
    daily = spark.read.schema(OBSERVATIONS_SCHEMA).parquet(_replay_daily_series(observations, store, end_d))
    first_logged = daily.agg(F.min("date")).first()[0]
    done = _replayed_days(spark, store)
    days = [start_d + dt.timedelta(days=n) for n in range((end_d - start_d).days + 1)]
    days = [day for day in days if day not in done and first_logged is not None and day >= first_logged]
    if days:
        forecasts = _forecasts_by_day(daily, current_ledger(spark, store, ledger), days[0], days[-1], store, forecaster)
    scored_to = None
    for day in days:
        current = current_ledger(spark, store, ledger)
        unscored = daily.where(F.col("date") > F.lit(scored_to)) if scored_to else daily
        due = forecasts.where(F.col("predicted_on") == F.lit(day)).join(led.targets_of(current, day), "location", "left_anti")
        scored = led.score_forecasts(current, up_to(unscored, day))
        result = _save_cycle(scored, led.new_forecast_rows(due, day), day, store)
        _mark_replayed(spark, store, day, result.version)
        scored_to = day
    return current_ledger(spark, store, ledger)


def _forecasts_by_day(daily: DataFrame, ledger: DataFrame, start: dt.date, end: dt.date, store: str, forecaster: Forecaster) -> DataFrame:
    """``(location, predicted_on, predicted_temp_c)`` for every day of a range that ``ledger`` has no forecast from."""
    path = _work_path(store, f"_forecasts-{end.isoformat()}")
    made = ledger.select("location", F.date_sub("target_date", 1).alias("predicted_on")).distinct()
    made = made.where(F.col("predicted_on").between(F.lit(start), F.lit(end)))
    BY_DAY[forecaster](spread_locations(daily, log=daily), start, end, made).write.mode("errorifexists").parquet(path)
    return daily.sparkSession.read.parquet(path)


def _replay_daily_series(observations: DataFrame, store: str, end: dt.date) -> str:
    """Path of the daily series up to ``end``, written afresh so that each replay sees today's log."""
    path = _work_path(store, f"_daily-{end.isoformat()}")
    first_reading_per_day(up_to(observations, end)).write.mode("errorifexists").parquet(path)
    return path


def _marker_root(store: str) -> str:
    return f"{store.rstrip('/')}/_days"


def _replayed_days(spark, store: str) -> dict:
    days = {}
    for name in list_children(spark, _marker_root(store)):
        if name.startswith("day="):
            day_text, _, version = name[4:].partition("@")
            days[dt.date.fromisoformat(day_text)] = int(version)
    return days


def _mark_replayed(spark, store: str, day: dt.date, version: int) -> None:
    make_folder(spark, f"{_marker_root(store)}/day={day.isoformat()}@{version}")


def not_yet_logged(rows: DataFrame, log: DataFrame) -> DataFrame:
    """Rows with no exact copy (all 11 log columns, nulls equal) already in ``log``.

    Only log rows within the rows' date range are compared; that filter
    reaches the log's scan, so a day's ingest does not read all history.
    """
    bounds = rows.agg(F.min("date").alias("lo"), F.max("date").alias("hi")).first()
    if bounds["lo"] is None:
        return rows
    existing = log.where(F.col("date").between(F.lit(bounds["lo"]), F.lit(bounds["hi"]))).select(*OBSERVATION_COLUMNS).distinct()
    same = [rows[c].eqNullSafe(existing[c]) for c in OBSERVATION_COLUMNS]
    condition = same[0]
    for clause in same[1:]:
        condition = condition & clause
    return rows.join(existing, condition, "left_anti")


def ingest_cycle(payloads: DataFrame, log_path: str, rejects_path: str, existing_log: DataFrame | None = None) -> DataFrame:
    """Validate landed payloads, append accepted rows to the log and set rejects aside.

    Bodies are parsed once; accepted rows and rejects come from the narrow
    result. With ``existing_log``, rows already logged exactly are skipped, and
    payloads already set aside are never set aside again, so running the
    ingest again over the same landing appends nothing. Returns the
    appended rows with their ``payload_id``, read back from what was written,
    which is also what the run reports (location, temperature and conditions
    per row).
    """
    spark = payloads.sparkSession
    run = uuid.uuid4().hex[:12]
    classified_dir, batch_dir = (f"{log_path.rstrip('/')}_{name}/batch-{run}" for name in ("classified", "landed"))
    flat = pay.flatten(pay.with_parsed(payloads), keep=["fetched_at", "reason"])
    pay.drop_copies(flat).write.mode("errorifexists").parquet(classified_dir)
    classified = spark.read.parquet(classified_dir)
    accepted = classified.where(F.col("reason").isNull()).select(*pay.FLAT_COLUMNS)
    if existing_log is not None:
        accepted = not_yet_logged(accepted, existing_log)
    accepted.write.mode("errorifexists").parquet(batch_dir)
    landed = spark.read.parquet(batch_dir)
    append_observations(landed.select(*OBSERVATION_COLUMNS), log_path)
    rejected = classified.where(F.col("reason").isNotNull()).select("payload_id", "location", "fetched_at", "reason")
    if exists(spark, rejects_path):
        known = spark.read.parquet(rejects_path).select("payload_id")
        rejected = rejected.join(known, "payload_id", "left_anti")
    rejected.write.mode("append").parquet(rejects_path)
    return landed.select(*pay.FLAT_COLUMNS)


def recover_missing_days(payloads: DataFrame, observations: DataFrame, ledger: DataFrame, log_path: str, store: str) -> DataFrame:
    """Log the days that only landed payloads know, and score the forecasts that waited for them.

    A day counts as logged if the log has any row for it. Returns the
    recovered rows with ``scored``, the number of forecasts each one scored.
    """
    spark = payloads.sparkSession
    path = f"{log_path.rstrip('/')}_recovered/run-{uuid.uuid4().hex[:12]}"
    logged = observations.select("location", "date").distinct()
    pay.daily_series_from_payloads(payloads).join(logged, ["location", "date"], "left_anti").write.parquet(path)
    recovered = spark.read.parquet(path).select(*pay.FLAT_COLUMNS)
    waiting = led.pending_forecasts(ledger).groupBy("location", F.col("target_date").alias("date")).agg(F.count(F.lit(1)).alias("_waiting"))
    scored = F.when(F.col("temperature_c").isNotNull(), F.coalesce("_waiting", F.lit(0))).otherwise(F.lit(0)).cast("bigint")
    report_path = f"{path}-report"
    recovered.join(waiting, ["location", "date"], "left").select(*pay.FLAT_COLUMNS, scored.alias("scored")).write.parquet(report_path)
    ledger_store.save_ledger(led.score_forecasts(ledger, recovered), store)
    append_observations(recovered.select(*OBSERVATION_COLUMNS), log_path)
    return spark.read.parquet(report_path)


def run_daily_cycles(payloads: DataFrame, start, end, out: str, forecaster: Forecaster = forest_forecasts) -> DataFrame:
    """The whole daily job for each day of a range, from landed payloads alone; returns what each run did.

    A run takes in the payloads that landed since the newest finished run before
    it (the first one: all until then), forecasts on the log so far and rebuilds the trend
    tables. Which payloads a run takes in and what it forecasts depend on the landing alone, so both are worked out for
    all days at once; the log and the ledger then grow run by run. Log, rejects, trends and report have a folder per run under
    ``out``, so a stopped range goes on with the first day that has no report, a
    later range goes on from an earlier one, and finished days are never repeated. One row per run and location logged
    by then: log rows appended, the forecast made, and its scored forecasts.
    """
    spark = payloads.sparkSession
    out, first = out.rstrip("/"), as_date(start)
    reported = [as_date(name.removeprefix("run_date=")) for name in list_children(spark, f"{out}/report") if name.startswith("run_date=")]
    finished = {d for d in reported if exists(spark, f"{out}/report/run_date={d}/_SUCCESS")}
    days = [first + dt.timedelta(days=n) for n in range((as_date(end) - first).days + 1)]
    if days := [day for day in days if day not in finished]:
        landed = _landed_by_run(payloads, days, first, finished, out)
        forecasts = _forecasts_by_run(landed, days, out, forecaster)
        # The log's trend doesn't depend on the ledger, so several days' small writes share the cores.
        with ThreadPoolExecutor(4) as pool:
            list(pool.map(lambda day: _log_trend(landed, day, out), days))
        for day in days:
            _run_day(landed, forecasts, day, out)
    report = spark.read.schema(f"{_REPORT_SCHEMA}, run_date date").parquet(f"{out}/report")
    inside = report.where(F.col("run_date").between(F.lit(as_date(start)), F.lit(as_date(end))))
    return inside.select("run_date", "location", "logged", "predicted_temp_c", "scored", "mae_c")


_REPORT_SCHEMA = "location string, logged bigint, predicted_temp_c double, scored bigint, mae_c double"


def _write_once(rows: DataFrame, path: str) -> None:
    """Write a run's table unless a stopped attempt of the same run finished it."""
    if not exists(rows.sparkSession, f"{path}/_SUCCESS"):
        rows.write.mode("append").parquet(path)


def _landed_by_run(payloads: DataFrame, days: list[dt.date], first: dt.date, finished: set[dt.date], out: str) -> DataFrame:
    """Flattened payloads, accepted or not, with the ``run_date`` that takes them in: those of earlier runs and of all ``days``."""
    spark, path = payloads.sparkSession, f"{out}/_landed-{uuid.uuid4().hex[:12]}"
    landed_on = utc_date(F.col("landed_at"))
    run_date = F.greatest(landed_on, F.lit(first))
    landed = payloads.where((landed_on <= F.lit(days[-1])) & run_date.isin(days))
    if before := [d for d in finished if d < first]:
        landed = landed.where(landed_on > F.lit(max(before)))
    flat = pay.flatten(pay.with_parsed(landed.withColumn("run_date", run_date)), keep=["fetched_at", "reason", "run_date"])
    # A copy that lands again later belongs to the first run that saw it.
    flat = flat.withColumn("_first", F.min("run_date").over(Window.partitionBy("payload_id"))).where("run_date = _first").drop("_first")
    earlier = [d for d in finished if d < days[0]]
    known = spark.read.parquet(f"{out}/classified").where(F.col("run_date").isin(earlier)) if earlier else None
    if known is not None:
        flat = flat.join(known.select("payload_id"), "payload_id", "left_anti")
    pay.drop_copies(flat).write.partitionBy("run_date").parquet(path)
    landed = spark.read.schema(flat.schema).parquet(path)
    return landed if known is None else landed.unionByName(known)


def _forecasts_by_run(landed: DataFrame, days: list[dt.date], out: str, forecaster: Forecaster) -> DataFrame:
    """``(location, predicted_on, predicted_temp_c)``: what each run forecasts from the payloads landed by then.

    A reading counts from its own day on, unless it lands later. A late one changes its place's history from that run
    on, so a place has one daily series per stretch of days without late readings, named by the stretch's first day.
    """
    spark, store = landed.sparkSession, f"{out}/ledger"
    log, start, end = landed.where(F.col("reason").isNull()), F.lit(days[0]), F.lit(days[-1])
    late = F.col("run_date") > F.greatest("date", start)
    stretches = log.where(late).select("location", F.col("run_date").alias("_from")).unionByName(log.select("location", start.alias("_from"))).distinct()
    last = F.date_sub(F.lead("_from").over(Window.partitionBy("location").orderBy("_from")), 1)
    stretches = stretches.withColumn("_to", F.coalesce(last, end))
    name = F.concat_ws(" ", F.col("_from").cast("string"), "location")
    series = log.join(stretches, "location").where(~late | (F.col("run_date") <= F.col("_from"))).withColumn("location", name)
    path = _work_path(store, f"_daily-{days[-1].isoformat()}")
    first_reading_per_day(series.where(F.col("date") <= end).select(*OBSERVATION_COLUMNS)).write.parquet(path)
    daily = spark.read.schema(OBSERVATIONS_SCHEMA).parquet(path)
    others = stretches.select(name.alias("location"), "_from", "_to", F.explode(F.sequence(start, end)).alias("predicted_on"))
    others = others.where(~F.col("predicted_on").between(F.col("_from"), F.col("_to")) | ~F.col("predicted_on").isin(days))
    path = _work_path(store, f"_forecasts-{days[-1].isoformat()}")
    made = BY_DAY[forecaster](spread_locations(daily, log=daily), days[0], days[-1], others.select("location", "predicted_on"))
    made.withColumn("location", F.expr("substring(location, 12)")).write.parquet(path)
    return spark.read.parquet(path)


def _log_as_of(landed: DataFrame, day: dt.date) -> DataFrame:
    return landed.where((F.col("run_date") <= F.lit(day)) & F.col("reason").isNull())


def _log_trend(landed: DataFrame, day: dt.date, out: str) -> None:
    """Rebuild the temperature trend from the log as of a day's run."""
    _write_once(trends.temperature_trend(_log_as_of(landed, day).select(*OBSERVATION_COLUMNS)), f"{out}/trends/temperature/run_date={day}")


def _run_day(landed: DataFrame, forecasts: DataFrame, day: dt.date, out: str) -> None:
    """Extend the log, score the last saved ledger, add the day's forecasts still due, save it, rebuild its trend and report."""
    spark, store, log = landed.sparkSession, f"{out}/ledger", _log_as_of(landed, day)
    _write_once(landed.where(F.col("run_date") == F.lit(day)).drop("run_date"), f"{out}/classified/run_date={day}")
    observations, current = log.select(*OBSERVATION_COLUMNS), current_ledger(spark, store, spark.createDataFrame([], LEDGER_SCHEMA))
    if up_to(observations, day).isEmpty():
        result = _nothing_written(current)
    else:
        due = forecasts.where(F.col("predicted_on") == F.lit(day)).join(led.targets_of(current, day), "location", "left_anti")
        result = _save_cycle(led.score_from_log(current, up_to(observations, day)), led.new_forecast_rows(due, day), day, store)
    _write_once(trends.forecast_vs_actual_trend(result.ledger), f"{out}/trends/forecast/run_date={day}")
    logged = log.groupBy("location").agg(F.count_if(F.col("run_date") == F.lit(day)).alias("logged"))
    made = result.ledger.where(F.col("predicted_on") == F.lit(day)).select("location", "predicted_temp_c")
    accuracy = result.mae_by_location.withColumnRenamed("mae", "mae_c")
    report = logged.join(made, "location", "left").join(accuracy, "location", "left").withColumn("scored", F.coalesce("scored", F.lit(0)))
    _write_once(report.select("location", "logged", "predicted_temp_c", "scored", "mae_c"), f"{out}/report/run_date={day}")


def trend_tables(observations: DataFrame, ledger: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The temperature trend of the log and the forecast trend of the ledger."""
    return trends.temperature_trend(observations), trends.forecast_vs_actual_trend(ledger)
