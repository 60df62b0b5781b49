"""The forecast ledger: selecting, scoring, extending and auditing forecasts.

A ledger row goes from pending (no actual yet) to scored exactly once.
Scoring joins only the pending rows to the daily series; scored rows pass
through untouched, so the join's input is the small pending slice rather than
the whole ledger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratocast.functions.numeric import absolute_error as abs_error_expr
from stratocast.functions.numeric import round2
from stratocast.operators.series import first_reading_per_day
from stratocast.schemas import LEDGER_COLUMNS


def pending_forecasts(ledger: DataFrame) -> DataFrame:
    """Rows still waiting for their actual temperature."""
    return ledger.where(F.col("actual_temp_c").isNull())


def scored_forecasts(ledger: DataFrame) -> DataFrame:
    """Rows that have an actual temperature; the error may still be null."""
    return ledger.where(F.col("actual_temp_c").isNotNull())


def score_forecasts(ledger: DataFrame, daily: DataFrame) -> DataFrame:
    """Fill actual and error of pending rows whose target day has a daily reading.

    ``daily`` must hold one row per (location, date). Only rows with a non-null
    temperature can score; a pending row for a missed day stays pending. Scored
    rows are never changed, so running it twice gives the same ledger.
    """
    actuals = daily.where(F.col("temperature_c").isNotNull()).select(
        "location", F.col("date").alias("target_date"), F.col("temperature_c").alias("_actual")
    )
    pending = pending_forecasts(ledger).join(actuals, ["location", "target_date"], "left")
    rescored = pending.select(
        "location",
        "predicted_on",
        "target_date",
        "predicted_temp_c",
        F.col("_actual").alias("actual_temp_c"),
        F.when(F.col("_actual").isNotNull(), abs_error_expr(F.col("predicted_temp_c"), F.col("_actual")))
        .otherwise(F.col("abs_error_c"))
        .alias("abs_error_c"),
    )
    return scored_forecasts(ledger).select(*LEDGER_COLUMNS).unionByName(rescored)


def score_from_log(ledger: DataFrame, observations: DataFrame) -> DataFrame:
    """``score_forecasts`` from the raw log, of which only the pending forecasts' target days are reduced."""
    awaited = pending_forecasts(ledger).select("location", F.col("target_date").alias("date")).distinct()
    return score_forecasts(ledger, first_reading_per_day(observations.join(awaited, ["location", "date"], "left_semi").select(observations.columns)))


def locations_due(observations: DataFrame, ledger: DataFrame, as_of) -> DataFrame:
    """Locations logged on or before ``as_of`` with no ledger row targeting ``as_of + 1``.

    An anti-join, planned before any model is fitted, so a rerun is a no-op.
    The ledger side is filtered to one target date at the scan.
    """
    as_of_col = F.lit(as_of).cast("date")
    logged = observations.where(F.col("date") <= as_of_col).select("location").distinct()
    return logged.join(targets_of(ledger, as_of), "location", "left_anti")


def targets_of(ledger: DataFrame, as_of) -> DataFrame:
    """Locations already holding a forecast for ``as_of + 1``."""
    tomorrow = F.date_add(F.lit(as_of).cast("date"), 1)
    return ledger.where(F.col("target_date") == tomorrow).select("location").distinct()


def new_forecast_rows(forecasts: DataFrame, as_of) -> DataFrame:
    """Shape ``(location, value)`` forecasts as pending ledger rows made on ``as_of``."""
    as_of_col = F.lit(as_of).cast("date")
    return forecasts.select(
        "location",
        as_of_col.alias("predicted_on"),
        F.date_add(as_of_col, 1).alias("target_date"),
        round2(F.col("predicted_temp_c")).alias("predicted_temp_c"),
        F.lit(None).cast("double").alias("actual_temp_c"),
        F.lit(None).cast("double").alias("abs_error_c"),
    )


def extend_ledger(ledger: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Union-all of the ledger and the day's new rows, columns matched by name."""
    return ledger.select(*LEDGER_COLUMNS).unionByName(new_rows.select(*LEDGER_COLUMNS))


def absolute_error(ledger: DataFrame) -> DataFrame:
    """Error of every row with both values, computed afresh and rounded to hundredths."""
    both = ledger.where(F.col("predicted_temp_c").isNotNull() & F.col("actual_temp_c").isNotNull())
    return both.select(
        "location",
        "target_date",
        "predicted_temp_c",
        "actual_temp_c",
        abs_error_expr(F.col("predicted_temp_c"), F.col("actual_temp_c")).alias("abs_error"),
    )


def mae_by_location(ledger: DataFrame) -> DataFrame:
    """Mean absolute error and count of rows with an error, per location, each repeat counted."""
    errors = ledger.where(F.col("abs_error_c").isNotNull())
    return errors.groupBy("location").agg(F.avg("abs_error_c").alias("mae"), F.count(F.lit(1)).alias("scored"))


def mae_overall(ledger: DataFrame) -> DataFrame:
    """One pooled mean absolute error over scored rows, not a mean of per-location values."""
    scored = scored_forecasts(ledger)
    return scored.agg(F.avg("abs_error_c").alias("mae"), F.count("abs_error_c").alias("scored"))


def new_key_collisions(ledger: DataFrame, new_rows: DataFrame, target_dates: list | None = None) -> DataFrame:
    """Keys of new rows that repeat within the new rows or already exist in the ledger.

    Pass ``target_dates`` when they are known, as for a day's forecasts: then
    only the ledger's rows on those dates are read.
    """
    keys = new_rows.groupBy("location", "target_date").agg(F.count(F.lit(1)).alias("_new"))
    if target_dates is not None:
        ledger = ledger.where(F.col("target_date").isin(target_dates))
    wanted = ledger.join(new_rows.select("location", "target_date").distinct(), ["location", "target_date"], "left_semi")
    existing = wanted.groupBy("location", "target_date").agg(F.count(F.lit(1)).alias("_old"))
    joined = keys.join(existing, ["location", "target_date"], "left")
    return joined.where((F.col("_new") > 1) | F.col("_old").isNotNull()).select("location", "target_date")


def validate_new_rows(ledger: DataFrame, new_rows: DataFrame, target_dates: list | None = None) -> None:
    """Raise if saving ``new_rows`` would give a forecast key a second row."""
    clashes = new_key_collisions(ledger, new_rows, target_dates).limit(5).collect()
    if clashes:
        keys = ", ".join(f"({r['location']}, {r['target_date']})" for r in clashes)
        raise ValueError(f"new forecasts repeat existing ledger keys: {keys}")


def forecast_error_by_condition(ledger: DataFrame, daily: DataFrame) -> DataFrame:
    """Mean absolute error of scored forecasts by the condition logged on their target day.

    Shows which weather the model misses. A scored row counts when the daily
    series has its target day with a non-null condition; repeats count each.
    The join is an equi-join on (location, date), so the daily series keeps
    its own partitioning.
    """
    conditions = daily.where(F.col("conditions").isNotNull()).select(
        "location", F.col("date").alias("target_date"), F.col("conditions").alias("condition")
    )
    scored = ledger.where(F.col("abs_error_c").isNotNull()).select("location", "target_date", "abs_error_c")
    joined = scored.join(conditions, ["location", "target_date"])
    return joined.groupBy("condition").agg(
        F.avg("abs_error_c").alias("mae"),
        F.count(F.lit(1)).alias("scored"),
        F.count_distinct("location").alias("locations"),
    )


def forecast_bias_by_location(ledger: DataFrame) -> DataFrame:
    """Mean signed error (forecast minus actual) per location over rows with both values.

    A bias far from zero next to a small spread means the model runs warm or
    cold at that place rather than being noisy.
    """
    both = ledger.where(F.col("predicted_temp_c").isNotNull() & F.col("actual_temp_c").isNotNull())
    error = F.col("predicted_temp_c") - F.col("actual_temp_c")
    return both.groupBy("location").agg(
        F.avg(error).alias("bias"),
        F.stddev_samp(error).alias("error_stddev"),
        F.count(F.lit(1)).alias("scored"),
    )


def ledger_duplicate_keys(ledger: DataFrame) -> DataFrame:
    """Forecast keys held by more than one row, with how many distinct rows they carry.

    Rows are first counted per whole row (nulls equal to nulls), then per key;
    both steps are hash aggregates with map-side combine.
    """
    per_row = ledger.groupBy(*LEDGER_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    per_key = per_row.groupBy("location", "target_date").agg(
        F.sum("_n").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
    )
    return per_key.where(F.col("rows") > 1)


def mended_forecasts(ledger: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The ledger with one row per forecast key and every error in step with its actual, and the surplus rows, unchanged.

    Of several rows with a key the forecast made first stays, since a forecast once made is never replaced; then one that is
    scored; then the lowest values. Mending the result again changes nothing.
    """
    order = [F.col("predicted_on"), F.col("actual_temp_c").isNull(), F.col("predicted_temp_c"), F.col("actual_temp_c"), F.col("abs_error_c")]
    ranked = ledger.select(*LEDGER_COLUMNS, F.row_number().over(Window.partitionBy("location", "target_date").orderBy(*order)).alias("_place"))
    error = abs_error_expr(F.col("predicted_temp_c"), F.col("actual_temp_c"))
    return ranked.where("_place = 1").drop("_place").withColumn("abs_error_c", error), ranked.where("_place > 1").drop("_place")


def recheck_accuracy(ledger: DataFrame, daily: DataFrame) -> DataFrame:
    """Per location, the accuracy of scored forecasts as it was stored and as today's daily series would give it.

    Late readings and corrections change the log after a forecast is scored, while the ledger keeps the actual it was scored with.
    Both means cover the forecasts whose target day still has a temperature (``confirmable``). The stored error isn't read, so
    rows that lack it count too.
    """
    today = daily.where(F.col("temperature_c").isNotNull()).select("location", F.col("date").alias("target_date"), F.col("temperature_c").alias("_today"))
    both = scored_forecasts(ledger).join(today, ["location", "target_date"], "left")
    known = F.col("_today").isNotNull()
    return both.groupBy("location").agg(
        F.count(F.lit(1)).alias("scored"),
        F.count("_today").alias("confirmable"),
        F.count_if(F.col("actual_temp_c") != F.col("_today")).alias("changed"),
        F.avg(F.when(known, F.abs(F.col("predicted_temp_c") - F.col("actual_temp_c")))).alias("stored_mae_c"),
        F.avg(F.abs(F.col("predicted_temp_c") - F.col("_today"))).alias("current_mae_c"),
    )


# Cross-check SQL (DuckDB) over views named after the tables, stating what these plans return.


def scored_ledger_sql(daily: str, ledger: str = "forecasts") -> str:
    """The ledger with pending rows scored against the daily series subquery ``daily``."""
    return f"""(SELECT f.location, f.predicted_on, f.target_date, f.predicted_temp_c,
        CASE WHEN f.actual_temp_c IS NULL THEN d.temperature_c ELSE f.actual_temp_c END AS actual_temp_c,
        CASE WHEN f.actual_temp_c IS NULL AND d.temperature_c IS NOT NULL
             THEN round(abs(f.predicted_temp_c - d.temperature_c), 2) ELSE f.abs_error_c END AS abs_error_c
      FROM {ledger} f
      LEFT JOIN (SELECT location, date, temperature_c FROM {daily} WHERE temperature_c IS NOT NULL) d
        ON f.actual_temp_c IS NULL AND f.location = d.location AND f.target_date = d.date)"""


def _daily(as_of: str | None = None) -> str:
    from stratocast.operators.series import daily_series_sql

    source = "observations" if as_of is None else f"(SELECT * FROM observations WHERE date <= DATE '{as_of}')"
    return daily_series_sql(source)


PENDING_FORECASTS_SQL = "SELECT * FROM forecasts WHERE actual_temp_c IS NULL"
SCORED_FORECASTS_SQL = "SELECT * FROM forecasts WHERE actual_temp_c IS NOT NULL"
SCORE_FORECASTS_SQL = f"SELECT * FROM {scored_ledger_sql(_daily())}"
ABSOLUTE_ERROR_SQL = """
SELECT location, target_date, predicted_temp_c, actual_temp_c, round(abs(predicted_temp_c - actual_temp_c), 2) AS abs_error
FROM forecasts WHERE predicted_temp_c IS NOT NULL AND actual_temp_c IS NOT NULL"""
MAE_BY_LOCATION_SQL = """
SELECT location, avg(abs_error_c) AS mae, count(*) AS scored FROM forecasts WHERE abs_error_c IS NOT NULL GROUP BY location"""
MAE_OVERALL_SQL = "SELECT avg(abs_error_c) AS mae, count(abs_error_c) AS scored FROM forecasts WHERE actual_temp_c IS NOT NULL"
ACCURACY_AFTER_SCORING_SQL = f"""
SELECT location, avg(abs_error_c) AS mae, count(*) AS scored
FROM {scored_ledger_sql(_daily())} WHERE abs_error_c IS NOT NULL GROUP BY location"""
LEDGER_DUPLICATE_KEYS_SQL = """
SELECT location, target_date, count(*) AS rows,
       count(DISTINCT (location, predicted_on, target_date, predicted_temp_c, actual_temp_c, abs_error_c)) AS distinct_rows
FROM forecasts GROUP BY location, target_date HAVING count(*) > 1"""
FORECAST_ERROR_BY_CONDITION_SQL = f"""
SELECT d.conditions AS condition, avg(f.abs_error_c) AS mae, count(*) AS scored, count(DISTINCT f.location) AS locations
FROM forecasts f JOIN {_daily()} d ON f.location = d.location AND f.target_date = d.date
WHERE f.abs_error_c IS NOT NULL AND d.conditions IS NOT NULL GROUP BY d.conditions"""
FORECAST_BIAS_BY_LOCATION_SQL = """
SELECT location, avg(predicted_temp_c - actual_temp_c) AS bias, stddev_samp(predicted_temp_c - actual_temp_c) AS error_stddev,
       count(*) AS scored
FROM forecasts WHERE predicted_temp_c IS NOT NULL AND actual_temp_c IS NOT NULL GROUP BY location"""
LOCATIONS_DUE_SQL = """
SELECT DISTINCT location FROM observations WHERE date <= DATE '2025-12-31'
  AND location NOT IN (SELECT location FROM forecasts WHERE target_date = DATE '2026-01-01')"""


def new_rows_sql(as_of: str, ledger: str = "forecasts") -> str:
    """Persistence forecasts for due, eligible locations as pending ledger rows."""
    from stratocast.operators.features import eligibility_sql

    return f"""(SELECT e.location, DATE '{as_of}' AS predicted_on, DATE '{as_of}' + 1 AS target_date,
        round(l.temperature_c, 2) AS predicted_temp_c, NULL::DOUBLE AS actual_temp_c, NULL::DOUBLE AS abs_error_c
      FROM {eligibility_sql(as_of)} e
      JOIN (SELECT location, temperature_c FROM {_daily(as_of)}
            QUALIFY row_number() OVER (PARTITION BY location ORDER BY date DESC) = 1) l ON e.location = l.location
      WHERE e.days >= 10 AND e.training >= 5 AND e.complete
        AND e.location NOT IN (SELECT location FROM {ledger} WHERE target_date = DATE '{as_of}' + 1))"""


NEW_FORECAST_ROWS_SQL = f"SELECT * FROM {new_rows_sql('2025-12-31')}"
EXTEND_LEDGER_SQL = f"SELECT * FROM forecasts UNION ALL SELECT * FROM {new_rows_sql('2025-12-31')}"
PERSISTENCE_FORECAST_CYCLE_SQL = f"""
WITH scored AS {scored_ledger_sql(_daily('2025-12-31'))}
SELECT * FROM scored UNION ALL SELECT * FROM {new_rows_sql('2025-12-31', 'scored')}"""
REPAIR_LEDGER_SQL = """
SELECT location, predicted_on, target_date, predicted_temp_c, actual_temp_c, round(abs(predicted_temp_c - actual_temp_c), 2) AS abs_error_c
FROM forecasts QUALIFY row_number() OVER (
  PARTITION BY location, target_date ORDER BY predicted_on, actual_temp_c IS NULL, predicted_temp_c, actual_temp_c) = 1"""
RECHECK_ACCURACY_SQL = f"""
SELECT f.location, count(*) AS scored, count(d.temperature_c) AS confirmable,
       count(*) FILTER (WHERE f.actual_temp_c <> d.temperature_c) AS changed,
       avg(abs(f.predicted_temp_c - f.actual_temp_c)) FILTER (WHERE d.temperature_c IS NOT NULL) AS stored_mae_c,
       avg(abs(f.predicted_temp_c - d.temperature_c)) AS current_mae_c
FROM forecasts f LEFT JOIN {_daily()} d ON f.location = d.location AND f.target_date = d.date
WHERE f.actual_temp_c IS NOT NULL GROUP BY f.location"""
RETIRE_LOCATIONS_SQL = """
WITH log AS (SELECT location, count(*) AS readings, max(date) AS last_date FROM observations GROUP BY location),
     made AS (SELECT location, count(*) AS forecasts, count(*) - count(actual_temp_c) AS pending FROM forecasts GROUP BY location)
SELECT location, coalesce(readings, 0) AS readings, last_date, coalesce(forecasts, 0) AS forecasts, coalesce(pending, 0) AS pending
FROM log FULL JOIN made USING (location) WHERE location NOT IN (SELECT location FROM locations)"""
