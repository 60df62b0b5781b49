"""The observation log as time series: the daily reduction and history audits.

The log is append-only and dirty: a day can hold several runs, rows repeat
exactly, and one station can hold a large share of all rows with many readings
per day. The daily reduction therefore works on ``(location, date)`` with a
map-side partial top-1, so a busy station is collapsed to one candidate per
day and map task before anything is shuffled; only the one-row-per-day series
is later shuffled by location for the windowed features.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_KEY = ["location", "date"]


def _earliest_run_order(columns: list[str]) -> list[str]:
    """Ordering of a day's runs: time first, then every other column in table order."""
    rest = [c for c in columns if c not in ("location", "date", "time_utc")]
    return ["time_utc", *rest]


def first_reading_per_day(observations: DataFrame) -> DataFrame:
    """One row per (location, date): the whole row of the day's earliest run.

    Ties on ``time_utc`` go to the row that is smallest by the remaining
    columns in table order, nulls first, so the result does not depend on
    input order, and exact repeats collapse. The top-1 filter on
    ``row_number`` is planned as a window group limit: each map task keeps
    one candidate per (location, date) before the shuffle.
    """
    return _ranked_runs(observations).where(F.col("_rn") == 1).drop("_rn")


def _ranked_runs(observations: DataFrame) -> DataFrame:
    order = _earliest_run_order(observations.columns)
    w = Window.partitionBy(*_KEY).orderBy(*[F.col(c).asc_nulls_first() for c in order])
    return observations.withColumn("_rn", F.row_number().over(w))


def dropped_repeat_readings(observations: DataFrame) -> DataFrame:
    """Log rows the daily reduction discards: every run of a day but the one it keeps."""
    return _ranked_runs(observations).where(F.col("_rn") > 1).drop("_rn")


def ordered_series(observations: DataFrame) -> DataFrame:
    """Raw temperatures per location numbered in time order (date, time, then the other columns).

    Exact repeats take consecutive numbers. A busy station can hold a large
    share of all rows, so the numbering is never done in one task per
    location: rows are numbered within their (location, date), and each day's
    offset is a running sum over the small per-day count table.
    """
    order = _earliest_run_order(observations.columns)
    in_day = Window.partitionBy(*_KEY).orderBy(*[F.col(c).asc_nulls_first() for c in order])
    numbered = observations.select(
        "location", "date", "time_utc", "temperature_c", F.row_number().over(in_day).alias("_in_day"),
    )
    day_counts = observations.groupBy(*_KEY).agg(F.count(F.lit(1)).alias("_runs"))
    before = Window.partitionBy("location").orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    offsets = day_counts.select(
        "location", "date", F.coalesce(F.sum("_runs").over(before), F.lit(0)).alias("_offset")
    )
    return numbered.join(offsets, _KEY).select(
        "location",
        (F.col("_offset") + F.col("_in_day")).cast("bigint").alias("seq"),
        "date",
        "time_utc",
        "temperature_c",
    )


def location_history_summary(observations: DataFrame) -> DataFrame:
    """Per location: first and last day, span, runs, logged days, multi-run days and missing days.

    Two hash aggregates: per (location, date) run counts, then per location.
    Both combine map-side, so a busy station never concentrates raw rows.
    """
    per_day = observations.groupBy(*_KEY).agg(F.count(F.lit(1)).alias("runs"))
    summary = per_day.groupBy("location").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.sum("runs").cast("bigint").alias("readings"),
        F.count(F.lit(1)).alias("days"),
        F.count_if(F.col("runs") > 1).alias("multi_run_days"),
    )
    span = F.datediff("last_date", "first_date")
    return summary.select(
        "location",
        "first_date",
        "last_date",
        span.alias("span_days"),
        "readings",
        "days",
        "multi_run_days",
        (span + 1 - F.col("days")).cast("bigint").alias("missing_days"),
    )


def location_gap_report(observations: DataFrame, min_missing_days: int = 7) -> DataFrame:
    """Stretches of more than ``min_missing_days`` missing days between two logged days, per location.

    Runs are first reduced to distinct (location, date) pairs with a map-side
    combine, so the window by location sees one row per logged day.
    """
    days = observations.select("location", "date").distinct()
    w = Window.partitionBy("location").orderBy("date")
    with_prev = days.withColumn("_prev", F.lag("date").over(w))
    missing = F.datediff("date", "_prev") - 1
    return with_prev.where(missing > min_missing_days).select(
        "location",
        F.date_add("_prev", 1).alias("gap_start"),
        F.date_sub("date", 1).alias("gap_end"),
        missing.alias("missing_days"),
    )


def stale_locations(observations: DataFrame, as_of) -> DataFrame:
    """Locations whose latest reading on or before ``as_of`` is older than ``as_of``."""
    as_of_col = F.lit(as_of).cast("date")
    last = (
        observations.where(F.col("date") <= as_of_col)
        .groupBy("location")
        .agg(F.max("date").alias("last_date"))
    )
    return last.where(F.col("last_date") < as_of_col).select(
        "location", "last_date", F.datediff(as_of_col, F.col("last_date")).alias("days_behind")
    )


def registry_coverage(locations: DataFrame, observations: DataFrame) -> DataFrame:
    """Places registered but never logged, and places logged but no longer registered.

    The log side is aggregated per location first, so the join sees one row
    per place on each side.
    """
    logged = observations.groupBy("location").agg(
        F.count(F.lit(1)).alias("readings"), F.max("date").alias("last_date")
    )
    registry = locations.select("location").distinct().withColumn("_registered", F.lit(True))
    both = logged.join(registry, "location", "full_outer")
    status = F.when(F.col("_registered").isNull(), F.lit("not_registered")).otherwise(F.lit("never_logged"))
    return both.where(F.col("_registered").isNull() | F.col("readings").isNull()).select(
        "location",
        status.alias("status"),
        F.coalesce(F.col("readings"), F.lit(0)).cast("bigint").alias("readings"),
        "last_date",
    )


# Cross-check SQL (DuckDB) over views named after the tables, stating what these plans return.

_ORDER_OF_RUNS_SQL = (
    "time_utc, temperature_c NULLS FIRST, feels_like_c NULLS FIRST, humidity_pct NULLS FIRST, "
    "wind_speed_kmh NULLS FIRST, precipitation_mm NULLS FIRST, day_min_c NULLS FIRST, "
    "day_max_c NULLS FIRST, conditions NULLS FIRST"
)


def daily_series_sql(source: str = "observations") -> str:
    """The one-reading-per-day series over ``source`` as a DuckDB subquery."""
    return f"""(SELECT * EXCLUDE (_rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY location, date ORDER BY {_ORDER_OF_RUNS_SQL}) AS _rn
        FROM {source}) WHERE _rn = 1)"""


FIRST_READING_PER_DAY_SQL = f"SELECT * FROM {daily_series_sql()}"

DROPPED_REPEAT_READINGS_SQL = f"SELECT * FROM observations EXCEPT ALL SELECT * FROM {daily_series_sql()}"

ORDERED_SERIES_SQL = f"""
SELECT location,
       row_number() OVER (PARTITION BY location ORDER BY date, {_ORDER_OF_RUNS_SQL}) AS seq,
       date, time_utc, temperature_c
FROM observations"""

LOCATION_HISTORY_SUMMARY_SQL = """
WITH per_day AS (SELECT location, date, count(*) AS runs FROM observations GROUP BY ALL)
SELECT location, min(date) AS first_date, max(date) AS last_date,
       datediff('day', min(date), max(date)) AS span_days,
       sum(runs) AS readings, count(*) AS days, count(*) FILTER (WHERE runs > 1) AS multi_run_days,
       datediff('day', min(date), max(date)) + 1 - count(*) AS missing_days
FROM per_day GROUP BY location"""

STALE_LOCATIONS_SQL = """
SELECT location, max(date) AS last_date, datediff('day', max(date), DATE '2025-12-31') AS days_behind
FROM observations WHERE date <= DATE '2025-12-31'
GROUP BY location HAVING max(date) < DATE '2025-12-31'"""

LOCATION_GAP_REPORT_SQL = """
SELECT location, prev + 1 AS gap_start, date - 1 AS gap_end, datediff('day', prev, date) - 1 AS missing_days
FROM (SELECT location, date, lag(date) OVER (PARTITION BY location ORDER BY date) AS prev
      FROM (SELECT DISTINCT location, date FROM observations))
WHERE datediff('day', prev, date) - 1 > 7"""

REGISTRY_COVERAGE_SQL = """
WITH logged AS (SELECT location, count(*) AS readings, max(date) AS last_date FROM observations GROUP BY location)
SELECT l.location, 'not_registered' AS status, l.readings, l.last_date
FROM logged l WHERE l.location NOT IN (SELECT location FROM locations)
UNION ALL
SELECT r.location, 'never_logged', 0, NULL
FROM (SELECT DISTINCT location FROM locations) r WHERE r.location NOT IN (SELECT location FROM logged)"""
