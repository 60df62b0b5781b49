"""Persistence baseline: tomorrow's temperature forecast as today's first reading."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _next_day_pairs(daily: DataFrame) -> DataFrame:
    """Pairs of daily rows on consecutive calendar days, both with a temperature.

    The row before comes from a window over the location's rows, so the log is
    read and reduced once; a gap between the two days breaks the pair.
    """
    w = Window.partitionBy("location").orderBy("date")
    rows = daily.where(F.col("temperature_c").isNotNull()).select(
        "location",
        "date",
        F.col("temperature_c").alias("_tomorrow"),
        F.lag("temperature_c").over(w).alias("_today"),
        F.lag("date").over(w).alias("_day_before"),
    )
    return rows.where(F.date_add("_day_before", 1) == F.col("date")).drop("_day_before")


def persistence_mae(daily: DataFrame) -> DataFrame:
    """Per location: how far each day's first reading is from the next day's."""
    pairs = _next_day_pairs(daily)
    return pairs.groupBy("location").agg(
        F.avg(F.abs(F.col("_tomorrow") - F.col("_today"))).alias("mae"), F.count(F.lit(1)).alias("pairs")
    )


def skill_vs_persistence(ledger: DataFrame, daily: DataFrame) -> DataFrame:
    """Model error against the persistence error on the same target days.

    A ledger row counts when it has an error and the daily series has
    temperatures on its target day and the day before.
    """
    pairs = _next_day_pairs(daily).select(
        "location",
        F.col("date").alias("target_date"),
        F.abs(F.col("_tomorrow") - F.col("_today")).alias("_persistence_error"),
    )
    counted = ledger.where(F.col("abs_error_c").isNotNull()).join(pairs, ["location", "target_date"])
    agg = counted.groupBy("location").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.avg("abs_error_c").alias("model_mae"),
        F.avg("_persistence_error").alias("persistence_mae"),
    )
    return agg.select(
        "location",
        "pairs",
        "model_mae",
        "persistence_mae",
        F.when(F.col("persistence_mae") != 0, 1 - F.col("model_mae") / F.col("persistence_mae")).alias("skill"),
    )


# Cross-check SQL (DuckDB) over views named after the tables, stating what these plans return.


def _pairs_sql() -> str:
    from stratocast.operators.series import daily_series_sql

    return f"""(SELECT t.location, t.date AS target_date, abs(t.temperature_c - y.temperature_c) AS err
      FROM {daily_series_sql()} t JOIN {daily_series_sql()} y
        ON t.location = y.location AND y.date = t.date - 1
      WHERE t.temperature_c IS NOT NULL AND y.temperature_c IS NOT NULL)"""


PERSISTENCE_MAE_SQL = f"SELECT location, avg(err) AS mae, count(*) AS pairs FROM {_pairs_sql()} GROUP BY location"

SKILL_VS_PERSISTENCE_SQL = f"""
SELECT location, count(*) AS pairs, avg(abs_error_c) AS model_mae, avg(err) AS persistence_mae,
       CASE WHEN avg(err) <> 0 THEN 1 - avg(abs_error_c) / avg(err) END AS skill
FROM forecasts f JOIN {_pairs_sql()} p USING (location, target_date)
WHERE f.abs_error_c IS NOT NULL GROUP BY location"""
