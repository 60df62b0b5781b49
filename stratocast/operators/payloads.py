"""Landed provider payloads: validation, rejects and flattening into log rows.

Payload bodies are by far the widest column. Every job here parses and
projects them map-side first, and only the narrow flattened rows (or reject
records) cross a shuffle. Re-delivered copies share a ``payload_id`` and are
equal in every column, so deduplicating after flattening is equivalent and
moves a fraction of the bytes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratocast.functions.conditions import decode_conditions
from stratocast.functions.payload import (
    CODE_KEY,
    CURRENT_KEYS,
    DAILY_MAX_KEY,
    DAILY_MIN_KEY,
    current_reading,
    daily_first,
    daily_size,
    has_path,
    only_object,
    parse_enclosed,
    required_paths,
)
from stratocast.functions.time import utc_date, utc_time_text
from stratocast.schemas import OBSERVATION_COLUMNS

REASONS = ("request_failed", "malformed_json", "missing_key", "empty_daily")
FLAT_COLUMNS = ["payload_id", *OBSERVATION_COLUMNS]


def drop_copies(rows: DataFrame) -> DataFrame:
    """Drop re-delivered copies from payload rows or from rows derived from them.

    Rows sharing a ``payload_id`` are copies, equal in every column, so whole
    rows are deduplicated: a hash aggregate with map-side combine, where a
    dedupe on the id alone would sort to pick one row per id.
    """
    return rows.distinct()


def dedupe_payloads(payloads: DataFrame) -> DataFrame:
    """One row per ``payload_id``; retries under other ids are separate fetches and stay."""
    return drop_copies(payloads)


def parse_once(payloads: DataFrame) -> DataFrame:
    """Add ``_v``, the parsed body, computed exactly once per row.

    The parse is the output of a one-element ``explode``. Filters on columns
    derived from ``_v`` cannot be pushed below the generator, so the optimizer
    never copies the parse into each predicate that uses it.
    """
    parsed = payloads.select("*", F.explode(F.array(parse_enclosed(F.col("body")))).alias("_v"))
    return parsed.withColumn("_v", only_object(F.col("_v")))


def with_parsed(payloads: DataFrame) -> DataFrame:
    """Add ``_v``, the parsed body, and ``reason``, the first rule a payload fails (NULL if accepted).

    Rules, in order: the request failed; the body is not one JSON object; a
    required key is absent (an explicit JSON null is present); a daily value
    is empty or no array.
    """
    parsed = parse_once(payloads)
    v = F.col("_v")
    failed = F.col("http_status").isNull() | (F.col("http_status") != 200) | F.col("error").isNotNull()
    missing = reduce(lambda a, b: a | b, [~has_path(v, p) for p in required_paths()])
    sizes = [F.coalesce(daily_size(v, key), F.lit(0)) for key in (DAILY_MIN_KEY, DAILY_MAX_KEY)]
    empty = (sizes[0] == 0) | (sizes[1] == 0)
    reason = (
        F.when(failed, F.lit(REASONS[0]))
        .when(v.isNull(), F.lit(REASONS[1]))
        .when(missing, F.lit(REASONS[2]))
        .when(empty, F.lit(REASONS[3]))
    )
    return parsed.withColumn("reason", reason)


def flatten(parsed: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Project parsed payloads onto ``payload_id`` and the 11 log columns (plus ``keep``)."""
    v = F.col("_v")
    ts = F.col("fetched_at")
    readings = [current_reading(v, key).alias(name) for name, key in CURRENT_KEYS.items()]
    return parsed.select(
        "payload_id",
        utc_date(ts).alias("date"),
        utc_time_text(ts).alias("time_utc"),
        "location",
        *readings,
        daily_first(v, DAILY_MIN_KEY).alias("day_min_c"),
        daily_first(v, DAILY_MAX_KEY).alias("day_max_c"),
        decode_conditions(current_reading(v, CODE_KEY, "int")).alias("conditions"),
        *(keep or []),
    )


def accepted_rows(payloads: DataFrame) -> DataFrame:
    """Flattened rows of accepted payloads, one per input row (copies included)."""
    parsed = with_parsed(payloads)
    return flatten(parsed.where(F.col("reason").isNull()))


def flatten_payloads(payloads: DataFrame) -> DataFrame:
    """Accepted payloads as ``payload_id`` plus the 11 log columns; copies give equal rows."""
    return accepted_rows(payloads).select(*FLAT_COLUMNS)


def accepted_log_rows(payloads: DataFrame) -> DataFrame:
    """One flattened row per accepted ``payload_id``, deduplicated after projection."""
    return drop_copies(accepted_rows(payloads).select(*FLAT_COLUMNS))


def reject_bad_payloads(payloads: DataFrame) -> DataFrame:
    """One row per rejected ``payload_id`` with its location, fetch time and first failing rule."""
    rejected = with_parsed(payloads).where(F.col("reason").isNotNull())
    return drop_copies(rejected.select("payload_id", "location", "fetched_at", "reason"))


def reject_reason_counts(payloads: DataFrame) -> DataFrame:
    """Rejected payload ids per location and reason."""
    return reject_bad_payloads(payloads).groupBy("location", "reason").agg(F.count(F.lit(1)).alias("rejects"))


def latest_reading_per_location(payloads: DataFrame) -> DataFrame:
    """Each location's accepted payload with the greatest ``fetched_at`` (ties: greater id).

    Top-1 per location; the map side keeps one candidate per location and
    task before the shuffle, so a busy station never lands whole in one task.
    Copies are equal rows, so they need no deduplication here.
    """
    parsed = with_parsed(payloads).where(F.col("reason").isNull())
    rows = parsed.select(
        "location",
        "fetched_at",
        "payload_id",
        current_reading(F.col("_v"), CURRENT_KEYS["temperature_c"]).alias("temperature_c"),
        decode_conditions(current_reading(F.col("_v"), CODE_KEY, "int")).alias("conditions"),
    )
    w = Window.partitionBy("location").orderBy(F.col("fetched_at").desc(), F.col("payload_id").desc())
    return rows.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").select(
        "location", "fetched_at", "temperature_c", "conditions"
    )


def decode_payload_conditions(payloads: DataFrame) -> DataFrame:
    """Weather code and its description for every parseable payload carrying ``current.weather_code``."""
    parsed = parse_once(payloads.select("payload_id", "body"))
    with_code = parsed.where(has_path(F.col("_v"), f"$.current.{CODE_KEY}"))
    code = current_reading(F.col("_v"), CODE_KEY, "int")
    return drop_copies(with_code.select("payload_id", code.alias("weather_code"), decode_conditions(code).alias("conditions")))


def daily_extremes(payloads: DataFrame) -> DataFrame:
    """First elements of the daily min and max arrays for every parseable payload with a daily object."""
    parsed = parse_once(payloads.select("payload_id", "body"))
    daily_is_object = F.try_variant_get(F.col("_v"), "$.daily", "map<string,variant>").isNotNull()
    return drop_copies(
        parsed.where(daily_is_object).select(
            "payload_id",
            daily_first(F.col("_v"), DAILY_MIN_KEY).alias("day_min_c"),
            daily_first(F.col("_v"), DAILY_MAX_KEY).alias("day_max_c"),
        )
    )


def stamp_utc(payloads: DataFrame) -> DataFrame:
    """UTC date and ``HH:MM:SS`` of each fetch, whatever the session time zone."""
    ts = F.col("fetched_at")
    return drop_copies(payloads.select("payload_id", "fetched_at")).select(
        "payload_id", "fetched_at", utc_date(ts).alias("date"), utc_time_text(ts).alias("time_utc")
    )


def daily_series_from_payloads(payloads: DataFrame) -> DataFrame:
    """One row per (location, UTC date): the accepted payload fetched first (ties: smaller id).

    A top-1 per (location, date) that Spark runs map-side before the shuffle,
    so copies and a busy station's many fetches collapse early.
    """
    parsed = with_parsed(payloads).where(F.col("reason").isNull())
    flat = flatten(parsed, keep=["fetched_at"])
    w = Window.partitionBy("location", "date").orderBy("fetched_at", "payload_id")
    return flat.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).select(*FLAT_COLUMNS)


def provider_forecast_error(payloads: DataFrame) -> DataFrame:
    """How far the provider's daily extremes miss, per location and days ahead.

    A payload forecasts the extremes of its own local day and those after it.
    Each later day is compared with what the first payload of that day says.
    """
    parsed = with_parsed(payloads).where(F.col("reason").isNull())
    v = F.col("_v")
    forecasts = parsed.select(
        "location",
        "fetched_at",
        "payload_id",
        F.transform(F.try_variant_get(v, "$.daily.time", "array<string>"), lambda t: t.try_cast("date")).alias("day"),
        F.try_variant_get(v, f"$.daily.{DAILY_MAX_KEY}", "array<double>").alias("high"),
        F.try_variant_get(v, f"$.daily.{DAILY_MIN_KEY}", "array<double>").alias("low"),
    ).withColumn("own_day", F.get("day", F.lit(0)))
    first = Window.partitionBy("location", "own_day").orderBy("fetched_at", "payload_id")
    counted = forecasts.where(F.col("own_day").isNotNull()).withColumn("_rn", F.row_number().over(first)).where("_rn = 1")
    entries = counted.select("location", F.posexplode(F.arrays_zip("day", "high", "low")).alias("days_ahead", "said"))
    said = entries.select("location", "days_ahead", "said.*").dropna()
    # All that is said about a day meets here: one row per payload that looked ahead to it, and the day's own.
    about = Window.partitionBy("location", "day")
    seen = {f"_{c}": F.max(F.when(F.col("days_ahead") == 0, F.col(c))).over(about) for c in ("high", "low")}
    pairs = said.withColumns(seen).where("days_ahead > 0").dropna()
    return pairs.groupBy("location", "days_ahead").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.avg(F.abs(F.col("high") - F.col("_high"))).alias("max_mae_c"),
        F.avg(F.abs(F.col("low") - F.col("_low"))).alias("min_mae_c"),
    )


# Cross-check SQL (DuckDB) over views named after the tables, stating what these plans return.


def _decode_sql(code: str) -> str:
    from stratocast.schemas import UNKNOWN_CONDITION, WEATHER_CODES

    arms = " ".join(f"WHEN {k} THEN '{v}'" for k, v in WEATHER_CODES.items())
    return f"CASE {code} {arms} ELSE '{UNKNOWN_CONDITION}' END"


def _present_sql(path: str) -> str:
    return f"json_extract(jbody, '{path}') IS NOT NULL"


# ``jbody`` is the body when it is one valid JSON object, else NULL; JSON functions only ever see valid text.
_VALID_SQL = "(SELECT *, CASE WHEN coalesce(json_valid(body), false) THEN body END AS vbody FROM payloads)"
_OBJECT_PAYLOADS_SQL = f"(SELECT * EXCLUDE (vbody), CASE WHEN json_type(vbody) = 'OBJECT' THEN vbody END AS jbody FROM {_VALID_SQL})"
_REASON_SQL = f"""CASE
    WHEN http_status IS NULL OR http_status <> 200 OR error IS NOT NULL THEN 'request_failed'
    WHEN jbody IS NULL THEN 'malformed_json'
    WHEN NOT ({" AND ".join(_present_sql(p) for p in required_paths())}) THEN 'missing_key'
    WHEN json_array_length(jbody, '$.daily.{DAILY_MIN_KEY}') = 0 OR json_array_length(jbody, '$.daily.{DAILY_MAX_KEY}') = 0
      THEN 'empty_daily'
  END"""

_CLASSIFIED_SQL = f"(SELECT *, {_REASON_SQL} AS reason FROM {_OBJECT_PAYLOADS_SQL})"

_FLAT_SELECT_SQL = f"""payload_id, (fetched_at AT TIME ZONE 'UTC')::DATE AS date,
    strftime(fetched_at AT TIME ZONE 'UTC', '%H:%M:%S') AS time_utc, location,
    {", ".join(f"json_extract(jbody, '$.current.{k}')::DOUBLE AS {n}" for n, k in CURRENT_KEYS.items())},
    json_extract(jbody, '$.daily.{DAILY_MIN_KEY}[0]')::DOUBLE AS day_min_c,
    json_extract(jbody, '$.daily.{DAILY_MAX_KEY}[0]')::DOUBLE AS day_max_c,
    {_decode_sql(f"json_extract(jbody, '$.current.{CODE_KEY}')::INTEGER")} AS conditions"""

FLATTEN_PAYLOADS_SQL = f"SELECT {_FLAT_SELECT_SQL} FROM {_CLASSIFIED_SQL} WHERE reason IS NULL"
INGEST_CYCLE_SQL = f"SELECT DISTINCT * FROM ({FLATTEN_PAYLOADS_SQL})"
DEDUPE_PAYLOADS_SQL = "SELECT DISTINCT * FROM payloads"
REJECT_BAD_PAYLOADS_SQL = f"SELECT DISTINCT payload_id, location, fetched_at, reason FROM {_CLASSIFIED_SQL} WHERE reason IS NOT NULL"
REJECT_REASON_COUNTS_SQL = f"SELECT location, reason, count(*) AS rejects FROM ({REJECT_BAD_PAYLOADS_SQL}) GROUP BY ALL"
LATEST_READING_PER_LOCATION_SQL = f"""
SELECT location, fetched_at, temperature_c, conditions FROM (
  SELECT p.location, p.fetched_at, p.payload_id,
         json_extract(jbody, '$.current.temperature_2m')::DOUBLE AS temperature_c,
         {_decode_sql(f"json_extract(jbody, '$.current.{CODE_KEY}')::INTEGER")} AS conditions
  FROM {_CLASSIFIED_SQL} p WHERE reason IS NULL)
QUALIFY row_number() OVER (PARTITION BY location ORDER BY fetched_at DESC, payload_id DESC) = 1"""
DECODE_CONDITIONS_SQL = f"""
SELECT DISTINCT payload_id, json_extract(jbody, '$.current.{CODE_KEY}')::INTEGER AS weather_code,
       {_decode_sql(f"json_extract(jbody, '$.current.{CODE_KEY}')::INTEGER")} AS conditions
FROM {_OBJECT_PAYLOADS_SQL} WHERE {_present_sql(f'$.current.{CODE_KEY}')}"""
DAILY_EXTREMES_SQL = f"""
SELECT DISTINCT payload_id, json_extract(jbody, '$.daily.{DAILY_MIN_KEY}[0]')::DOUBLE AS day_min_c,
       json_extract(jbody, '$.daily.{DAILY_MAX_KEY}[0]')::DOUBLE AS day_max_c
FROM {_OBJECT_PAYLOADS_SQL} WHERE json_type(jbody, '$.daily') = 'OBJECT'"""
STAMP_UTC_SQL = """
SELECT DISTINCT payload_id, fetched_at, (fetched_at AT TIME ZONE 'UTC')::DATE AS date,
       strftime(fetched_at AT TIME ZONE 'UTC', '%H:%M:%S') AS time_utc
FROM payloads"""
DAILY_SERIES_FROM_PAYLOADS_SQL = f"""
SELECT * EXCLUDE (fetched_at) FROM (SELECT {_FLAT_SELECT_SQL}, fetched_at FROM {_CLASSIFIED_SQL} WHERE reason IS NULL)
QUALIFY row_number() OVER (PARTITION BY location, date ORDER BY fetched_at, payload_id) = 1"""
