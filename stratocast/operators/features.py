"""Model inputs per daily row: seasonal encoding, lags, rolling statistics and the target.

All features share one window, ``partitionBy(location).orderBy(date)``, so
Spark sorts the daily series once and evaluates every lag, lead and rolling
frame in the same Window operator. Positions count rows, not calendar days: a
missing day is skipped, never filled. A location's partition holds one row per
logged day, so its size is bounded by the length of its history, not by how
many runs it logged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratocast.functions.time import day_of_year, doy_cos, doy_sin
from stratocast.schemas import (
    BASE_FEATURE_COLUMNS,
    LAGS,
    MIN_HISTORY_DAYS,
    MIN_TRAINING_ROWS,
    READING_COLUMNS,
    ROLLING_MEAN_WINDOWS,
    ROLLING_STD_WINDOW,
)

FEATURE_TABLE_COLUMNS = ["location", "date", *BASE_FEATURE_COLUMNS, "target"]


def series_window(key: str = "location", time: str = "date") -> Window:
    """The window every feature shares: a location's daily rows in date order."""
    return Window.partitionBy(key).orderBy(time)


def _full_frame(value: Column, n: int, agg) -> Column:
    """Aggregate of the ``n`` rows before the current one; null unless all exist and are non-null."""
    frame = series_window().rowsBetween(-n, -1)
    return F.when(F.count(value).over(frame) == n, agg(value).over(frame))


def lag_columns(temperature: str = "temperature_c") -> dict[str, Column]:
    """``lag_n`` columns: the temperature ``n`` daily rows back."""
    t = F.col(temperature)
    return {f"lag_{n}": F.lag(t, n).over(series_window()) for n in LAGS}


def rolling_columns(temperature: str = "temperature_c") -> dict[str, Column]:
    """Rolling means over 3 and 7 previous rows and the 7-row sample deviation, null unless full."""
    t = F.col(temperature)
    cols = {f"rolling_mean_{n}": _full_frame(t, n, F.avg) for n in ROLLING_MEAN_WINDOWS}
    cols[f"rolling_std_{ROLLING_STD_WINDOW}"] = _full_frame(t, ROLLING_STD_WINDOW, F.stddev_samp)
    return cols


def target_column(temperature: str = "temperature_c") -> Column:
    """The next daily row's temperature, however many days later it is."""
    return F.lead(F.col(temperature), 1).over(series_window())


def seasonal_encoding(dates: DataFrame) -> DataFrame:
    """Day of year and its sine and cosine on a 365.25-day circle."""
    d = F.col("date")
    return dates.select("date", day_of_year(d).alias("day_of_year"), doy_sin(d).alias("doy_sin"), doy_cos(d).alias("doy_cos"))


def temperature_lags(daily: DataFrame) -> DataFrame:
    """Per daily row, its temperature and the temperatures 1, 2, 3, 5 and 7 rows back."""
    return daily.select("location", "date", "temperature_c", *[c.alias(n) for n, c in lag_columns().items()])


def rolling_means(daily: DataFrame) -> DataFrame:
    """Per daily row, the means of the previous 3 and 7 temperatures."""
    cols = rolling_columns()
    return daily.select("location", "date", *[cols[f"rolling_mean_{n}"].alias(f"rolling_mean_{n}") for n in ROLLING_MEAN_WINDOWS])


def rolling_stddev(daily: DataFrame) -> DataFrame:
    """Per daily row, the sample deviation of the previous 7 temperatures."""
    name = f"rolling_std_{ROLLING_STD_WINDOW}"
    return daily.select("location", "date", rolling_columns()[name].alias(name))


def next_reading_target(daily: DataFrame) -> DataFrame:
    """Per daily row, the next row's temperature."""
    return daily.select("location", "date", target_column().alias("target"))


def missing_readings(df: DataFrame) -> list[str]:
    """Reading columns the model needs that ``df`` does not have."""
    return [c for c in READING_COLUMNS if c not in df.columns]


def with_features(daily: DataFrame) -> DataFrame:
    """Add the 17 base features and ``target`` to every daily row; no row is dropped.

    A reading column the series lacks is added as nulls, so the features
    still compute, and ``_readings_present`` records the absence for
    ``with_gates``, which then refuses every location.
    """
    absent = missing_readings(daily)
    if absent:
        daily = daily.withColumns({c: F.lit(None).cast("double") for c in absent})
    daily = daily.withColumn("_readings_present", F.lit(not absent))
    d = F.col("date")
    cols: dict[str, Column] = {"doy_sin": doy_sin(d), "doy_cos": doy_cos(d)}
    cols.update(lag_columns())
    cols.update(rolling_columns())
    cols["target"] = target_column()
    return daily.withColumns(cols)


def feature_table(daily: DataFrame) -> DataFrame:
    """The model's base features and next-day target for every daily row."""
    return with_features(daily).select(*FEATURE_TABLE_COLUMNS)


def complete_features() -> Column:
    """True when all 17 base features are present."""
    return F.greatest(*[F.col(c).isNull() for c in BASE_FEATURE_COLUMNS]) == F.lit(False)


def trainable() -> Column:
    """True for a row the model can learn from: all features and the target present."""
    return complete_features() & F.col("target").isNotNull()


def training_rows(features: DataFrame) -> DataFrame:
    """Feature rows with all 17 base features and the target present."""
    return features.where(trainable()).select(*FEATURE_TABLE_COLUMNS)


def with_gates(features: DataFrame) -> DataFrame:
    """Add per-location gate inputs to each feature row without a join.

    ``days`` and ``training`` count over the whole location partition,
    ``is_latest`` marks the row with the greatest date and
    ``latest_complete`` carries that row's completeness to every row. All use
    the feature windows' partitioning and date order, so Spark adds neither
    an exchange nor another sort.
    """
    w = series_window()
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    columns_present = F.col("_readings_present") if "_readings_present" in features.columns else F.lit(not missing_readings(features))
    return features.withColumns(
        {
            "days": F.count(F.lit(1)).over(whole),
            "training": F.count_if(trainable()).over(whole),
            "is_latest": F.lead(F.col("date"), 1).over(w).isNull(),
            "latest_complete": F.last(complete_features()).over(whole),
        }
    ).withColumn("status", gate_status(F.col("days"), F.col("training"), F.col("latest_complete"), columns_present))


def gate_status(days: Column, training: Column, complete: Column, columns_present: Column | None = None) -> Column:
    """The first gate that fails, else ``eligible``. Fewer than 13 days never pass."""
    present = F.lit(True) if columns_present is None else columns_present
    return (
        F.when(days < MIN_HISTORY_DAYS, F.lit("too_little_history"))
        .when(~present, F.lit("missing_columns"))
        .when(training < MIN_TRAINING_ROWS, F.lit("too_few_training_rows"))
        .when(~complete, F.lit("latest_row_incomplete"))
        .otherwise(F.lit("eligible"))
    )


def latest_feature_row(features: DataFrame) -> DataFrame:
    """Each location's last daily row, whatever its nulls, with a completeness flag.

    Top-1 per location by date; Catalyst plans it as a window group limit.
    """
    w = Window.partitionBy("location").orderBy(F.col("date").desc())
    return (
        features.withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .select("location", "date", *BASE_FEATURE_COLUMNS, complete_features().alias("complete"))
    )


def forecast_eligibility(features: DataFrame) -> DataFrame:
    """Per location: daily rows, training rows, latest-row completeness and the first failing gate.

    A hash aggregate over the feature rows; ``max_by`` picks the latest row's
    completeness without a second pass. Rows from ``with_features`` also tell
    whether the log has every reading column.
    """
    present = F.bool_and("_readings_present") if "_readings_present" in features.columns else F.lit(True)
    agg = features.groupBy("location").agg(
        F.count(F.lit(1)).alias("days"),
        F.count_if(trainable()).alias("training"),
        F.max_by(complete_features(), F.col("date")).alias("complete"),
        present.alias("_present"),
    )
    status = gate_status(F.col("days"), F.col("training"), F.col("complete"), F.col("_present"))
    return agg.select("location", "days", "training", "complete", status.alias("status"))


def eligibility_timeline(daily: DataFrame) -> DataFrame:
    """Per location, the first day each forecast gate would pass if that day were ``as_of``.

    As of a daily row, the history is that row and the ones before it; a
    training row is an earlier row with complete features whose next row (at
    most the current one) has a temperature; the latest row is the current
    one. Running counts over the feature window give every day's gate inputs
    in one pass, so no day is replayed.
    """
    w = series_window()
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    feats = with_features(daily)
    learnable = complete_features() & F.col("target").isNotNull()
    timeline = feats.select(
        "location",
        "date",
        F.row_number().over(w).alias("_days"),
        F.coalesce(F.sum(learnable.cast("int")).over(before), F.lit(0)).alias("_training"),
        complete_features().alias("_complete"),
    )
    history = F.col("_days") >= MIN_HISTORY_DAYS
    training = history & (F.col("_training") >= MIN_TRAINING_ROWS)
    eligible = training & F.col("_complete")
    return timeline.groupBy("location").agg(
        F.min(F.when(history, F.col("date"))).alias("enough_history_on"),
        F.min(F.when(training, F.col("date"))).alias("enough_training_on"),
        F.min(F.when(eligible, F.col("date"))).alias("first_eligible_on"),
    )


def gates_by_day(daily: DataFrame, start, end) -> DataFrame:
    """Each location's gate inputs and ``status`` for the days from ``start`` to ``end``: ``temperature_c`` is the latest one's.

    A daily row is the latest one until the next, so its running counts hold for all days between, ``_from`` to ``_to``.
    """
    w = series_window()
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    first, last = (F.lit(d).cast("date") for d in (start, end))
    latest = with_features(daily).select(
        "location",
        "temperature_c",
        F.greatest(first, F.col("date")).alias("_from"),
        F.least(last, F.date_sub(F.lead("date").over(w), 1)).alias("_to"),
        F.row_number().over(w).cast("bigint").alias("days"),
        F.coalesce(F.sum(trainable().cast("int")).over(before), F.lit(0)).alias("training"),
        complete_features().alias("_complete"),
        "_readings_present",
    )
    status = gate_status(F.col("days"), F.col("training"), F.col("_complete"), F.col("_readings_present"))
    return latest.withColumn("status", status).where("_from <= _to")


def forecast_skips(daily: DataFrame, start, end) -> DataFrame:
    """Each location and day from ``start`` to ``end`` without a forecast, and the first gate it fails as of that day.

    A location is reported from its first logged day on; a log that lacks a reading column fails ``missing_columns``.
    """
    skipped = gates_by_day(daily, start, end).where("status <> 'eligible'")
    return skipped.select("location", F.explode(F.sequence("_from", "_to")).alias("predicted_on"), "days", "training", "status")


def condition_transitions(daily: DataFrame) -> DataFrame:
    """Per location, how often each logged condition is followed by each other on the next daily row.

    The next row comes from the shared feature window, so "next" counts rows,
    not days; pairs with a missing condition on either side are left out.
    """
    nxt = F.lead(F.col("conditions"), 1).over(series_window())
    pairs = daily.select("location", F.col("conditions").alias("from_condition"), nxt.alias("to_condition"))
    return (
        pairs.where(F.col("from_condition").isNotNull() & F.col("to_condition").isNotNull())
        .groupBy("location", "from_condition", "to_condition")
        .agg(F.count(F.lit(1)).alias("transitions"))
    )


def condition_vocabulary(daily: DataFrame) -> DataFrame:
    """Per location, its distinct non-null conditions, numbered in code-point order of the text.

    One grouped aggregate collects each location's set (a few dozen texts at
    most), sorted in binary order, which is code-point order for UTF-8.
    """
    sets = daily.groupBy("location").agg(F.sort_array(F.collect_set("conditions")).alias("_vocab"))
    numbered = sets.select("location", F.posexplode("_vocab").alias("_pos", "condition"))
    return numbered.select(
        "location",
        (F.col("_pos") + 1).cast("int").alias("position"),
        "condition",
        F.concat(F.lit("cond_"), F.col("condition")).alias("column_name"),
    )


def one_hot_conditions(daily: DataFrame) -> DataFrame:
    """One 0/1 indicator per daily row and per condition of the location's own vocabulary.

    The vocabulary is collected over the location partition (at most a few
    dozen distinct texts), then each row is expanded against it; no join and
    no pivot, which would add a shuffle and a ``null`` column.
    """
    whole = Window.partitionBy("location")
    with_vocab = daily.select("location", "date", "conditions", F.collect_set("conditions").over(whole).alias("_vocab"))
    expanded = with_vocab.select("location", "date", "conditions", F.explode("_vocab").alias("condition"))
    return expanded.select(
        "location",
        "date",
        "condition",
        F.when(F.col("conditions") == F.col("condition"), F.lit(1.0)).otherwise(F.lit(0.0)).alias("value"),
    )


__all__ = [
    "FEATURE_TABLE_COLUMNS",
    "READING_COLUMNS",
    "complete_features",
    "condition_vocabulary",
    "feature_table",
    "forecast_eligibility",
    "forecast_skips",
    "latest_feature_row",
    "next_reading_target",
    "one_hot_conditions",
    "rolling_means",
    "rolling_stddev",
    "seasonal_encoding",
    "temperature_lags",
    "training_rows",
    "with_features",
    "with_gates",
]


# Cross-check SQL (DuckDB) over views named after the tables, stating what these plans return.


def feature_rows_sql(daily: str) -> str:
    """Features and target of every row of the daily series subquery ``daily``."""
    return f"""(SELECT location, date,
        sin(2 * pi() * dayofyear(date) / 365.25) AS doy_sin,
        cos(2 * pi() * dayofyear(date) / 365.25) AS doy_cos,
        temperature_c, feels_like_c, humidity_pct, wind_speed_kmh, precipitation_mm, day_min_c, day_max_c,
        lag(temperature_c, 1) OVER w AS lag_1, lag(temperature_c, 2) OVER w AS lag_2,
        lag(temperature_c, 3) OVER w AS lag_3, lag(temperature_c, 5) OVER w AS lag_5,
        lag(temperature_c, 7) OVER w AS lag_7,
        CASE WHEN count(temperature_c) OVER w3 = 3 THEN avg(temperature_c) OVER w3 END AS rolling_mean_3,
        CASE WHEN count(temperature_c) OVER w7 = 7 THEN avg(temperature_c) OVER w7 END AS rolling_mean_7,
        CASE WHEN count(temperature_c) OVER w7 = 7 THEN stddev_samp(temperature_c) OVER w7 END AS rolling_std_7,
        lead(temperature_c, 1) OVER w AS target,
        conditions
      FROM {daily}
      WINDOW w AS (PARTITION BY location ORDER BY date),
             w3 AS (PARTITION BY location ORDER BY date ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING),
             w7 AS (PARTITION BY location ORDER BY date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING))"""


_BASE = ", ".join(BASE_FEATURE_COLUMNS)
_COMPLETE_SQL = " AND ".join(f"{c} IS NOT NULL" for c in BASE_FEATURE_COLUMNS)


def _daily_sql(as_of: str | None = None) -> str:
    from stratocast.operators.series import daily_series_sql

    source = "observations" if as_of is None else f"(SELECT * FROM observations WHERE date <= DATE '{as_of}')"
    return daily_series_sql(source)


ELIGIBILITY_TIMELINE_SQL = f"""
WITH f AS (SELECT *, ({_COMPLETE_SQL}) AS complete,
                  ({_COMPLETE_SQL} AND target IS NOT NULL)::INTEGER AS learnable
           FROM {feature_rows_sql(_daily_sql())}),
     t AS (SELECT location, date, complete,
                  row_number() OVER (PARTITION BY location ORDER BY date) AS days,
                  coalesce(sum(learnable) OVER (PARTITION BY location ORDER BY date
                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS training
           FROM f)
SELECT location,
       min(date) FILTER (WHERE days >= 10) AS enough_history_on,
       min(date) FILTER (WHERE days >= 10 AND training >= 5) AS enough_training_on,
       min(date) FILTER (WHERE days >= 10 AND training >= 5 AND complete) AS first_eligible_on
FROM t GROUP BY location"""

FEATURE_TABLE_SQL = f"SELECT location, date, {_BASE}, target FROM {feature_rows_sql(_daily_sql())}"
TEMPERATURE_LAGS_SQL = f"SELECT location, date, temperature_c, lag_1, lag_2, lag_3, lag_5, lag_7 FROM {feature_rows_sql(_daily_sql())}"
ROLLING_MEANS_SQL = f"SELECT location, date, rolling_mean_3, rolling_mean_7 FROM {feature_rows_sql(_daily_sql())}"
ROLLING_STDDEV_SQL = f"SELECT location, date, rolling_std_7 FROM {feature_rows_sql(_daily_sql())}"
NEXT_READING_TARGET_SQL = f"SELECT location, date, target FROM {feature_rows_sql(_daily_sql())}"
TRAINING_ROWS_SQL = f"SELECT location, date, {_BASE}, target FROM {feature_rows_sql(_daily_sql())} WHERE {_COMPLETE_SQL} AND target IS NOT NULL"
LATEST_FEATURE_ROW_SQL = f"""
SELECT location, date, {_BASE}, ({_COMPLETE_SQL}) AS complete
FROM {feature_rows_sql(_daily_sql())} QUALIFY row_number() OVER (PARTITION BY location ORDER BY date DESC) = 1"""
TODAYS_MODEL_INPUTS_SQL = f"""
SELECT location, date, {_BASE}
FROM {feature_rows_sql(_daily_sql('2025-12-31'))} QUALIFY row_number() OVER (PARTITION BY location ORDER BY date DESC) = 1"""


def eligibility_sql(as_of: str) -> str:
    """Per-location gate inputs as of ``as_of``, as a DuckDB subquery."""
    return f"""(SELECT location, count(*) AS days,
        count(*) FILTER (WHERE {_COMPLETE_SQL} AND target IS NOT NULL) AS training,
        arg_max({_COMPLETE_SQL}, date) AS complete
      FROM {feature_rows_sql(_daily_sql(as_of))} GROUP BY location)"""


FORECAST_ELIGIBILITY_SQL = f"""
SELECT location, days, training, complete,
       CASE WHEN days < 10 THEN 'too_little_history' WHEN training < 5 THEN 'too_few_training_rows'
            WHEN NOT complete THEN 'latest_row_incomplete' ELSE 'eligible' END AS status
FROM {eligibility_sql('2025-12-31')}"""

FORECAST_SKIPS_SQL = f"""
WITH t AS (SELECT location, date, ({_COMPLETE_SQL}) AS complete, count(*) OVER past AS days, lead(date) OVER w AS next,
                  count(*) FILTER (WHERE {_COMPLETE_SQL} AND target IS NOT NULL) OVER earlier AS training
           FROM {feature_rows_sql(_daily_sql())}
           WINDOW w AS (PARTITION BY location ORDER BY date),
                  past AS (PARTITION BY location ORDER BY date ROWS UNBOUNDED PRECEDING),
                  earlier AS (PARTITION BY location ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
     asked AS (SELECT unnest(generate_series(DATE '2025-12-01', DATE '2025-12-31', INTERVAL 1 DAY))::DATE AS day)
SELECT location, day AS predicted_on, days, training,
       CASE WHEN days < 10 THEN 'too_little_history' WHEN training < 5 THEN 'too_few_training_rows'
            ELSE 'latest_row_incomplete' END AS status
FROM t JOIN asked ON date <= day AND (next IS NULL OR next > day)
WHERE days < 10 OR training < 5 OR NOT complete"""

SEASONAL_ENCODING_SQL = """
SELECT date, dayofyear(date)::INTEGER AS day_of_year,
       sin(2 * pi() * dayofyear(date) / 365.25) AS doy_sin, cos(2 * pi() * dayofyear(date) / 365.25) AS doy_cos
FROM (SELECT DISTINCT date FROM observations)"""

CONDITION_VOCABULARY_SQL = f"""
SELECT location, row_number() OVER (PARTITION BY location ORDER BY conditions)::INTEGER AS position,
       conditions AS condition, 'cond_' || conditions AS column_name
FROM (SELECT DISTINCT location, conditions FROM {_daily_sql()} WHERE conditions IS NOT NULL)"""

CONDITION_TRANSITIONS_SQL = f"""
SELECT location, from_condition, to_condition, count(*) AS transitions
FROM (SELECT location, conditions AS from_condition,
             lead(conditions) OVER (PARTITION BY location ORDER BY date) AS to_condition
      FROM {_daily_sql()})
WHERE from_condition IS NOT NULL AND to_condition IS NOT NULL GROUP BY ALL"""

ONE_HOT_CONDITIONS_SQL = f"""
WITH d AS {_daily_sql()},
     v AS (SELECT DISTINCT location, conditions AS condition FROM d WHERE conditions IS NOT NULL)
SELECT d.location, d.date, v.condition, CASE WHEN d.conditions = v.condition THEN 1.0 ELSE 0.0 END AS value
FROM d JOIN v ON d.location = v.location"""
