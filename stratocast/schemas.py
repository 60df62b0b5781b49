"""Table schemas, column lists and fixed dictionaries shared by every job."""

from __future__ import annotations

from pyspark.sql import types as T

LOCATION = "location"
DATE = "date"
TEMPERATURE = "temperature_c"

# Registry of places to fetch.
LOCATIONS_SCHEMA = T.StructType(
    [
        T.StructField("location", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
    ]
)

# Observation log: one row per location per logging run, in this fixed column order.
OBSERVATION_COLUMNS = [
    "date",
    "time_utc",
    "location",
    "temperature_c",
    "feels_like_c",
    "humidity_pct",
    "wind_speed_kmh",
    "precipitation_mm",
    "day_min_c",
    "day_max_c",
    "conditions",
]

OBSERVATIONS_SCHEMA = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("time_utc", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("temperature_c", T.DoubleType()),
        T.StructField("feels_like_c", T.DoubleType()),
        T.StructField("humidity_pct", T.DoubleType()),
        T.StructField("wind_speed_kmh", T.DoubleType()),
        T.StructField("precipitation_mm", T.DoubleType()),
        T.StructField("day_min_c", T.DoubleType()),
        T.StructField("day_max_c", T.DoubleType()),
        T.StructField("conditions", T.StringType()),
    ]
)

# The seven readings carried from the log into the model input.
READING_COLUMNS = [
    "temperature_c",
    "feels_like_c",
    "humidity_pct",
    "wind_speed_kmh",
    "precipitation_mm",
    "day_min_c",
    "day_max_c",
]

# Forecast ledger: one-day-ahead forecasts; the last two columns stay null while pending.
LEDGER_COLUMNS = [
    "location",
    "predicted_on",
    "target_date",
    "predicted_temp_c",
    "actual_temp_c",
    "abs_error_c",
]

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("location", T.StringType()),
        T.StructField("predicted_on", T.DateType()),
        T.StructField("target_date", T.DateType()),
        T.StructField("predicted_temp_c", T.DoubleType()),
        T.StructField("actual_temp_c", T.DoubleType()),
        T.StructField("abs_error_c", T.DoubleType()),
    ]
)

# Raw provider responses as landed.
PAYLOADS_SCHEMA = T.StructType(
    [
        T.StructField("payload_id", T.LongType()),
        T.StructField("location", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("error", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
)

# Model input, in this order: seasonal encoding, the seven readings, lags and rolling statistics.
LAGS = (1, 2, 3, 5, 7)
ROLLING_MEAN_WINDOWS = (3, 7)
ROLLING_STD_WINDOW = 7

BASE_FEATURE_COLUMNS = (
    ["doy_sin", "doy_cos"]
    + READING_COLUMNS
    + [f"lag_{n}" for n in LAGS]
    + [f"rolling_mean_{n}" for n in ROLLING_MEAN_WINDOWS]
    + [f"rolling_std_{ROLLING_STD_WINDOW}"]
)

# WMO weather codes and their descriptions, as the provider documents them.
# Any other code, and a missing code, decodes to UNKNOWN_CONDITION.
WEATHER_CODES = {
    0: "Clear sky",
    1: "Mainly clear",
    2: "Partly cloudy",
    3: "Overcast",
    45: "Fog",
    48: "Depositing rime fog",
    51: "Light drizzle",
    53: "Moderate drizzle",
    55: "Dense drizzle",
    61: "Slight rain",
    63: "Moderate rain",
    65: "Heavy rain",
    71: "Slight snow",
    73: "Moderate snow",
    75: "Heavy snow",
    80: "Slight showers",
    81: "Moderate showers",
    82: "Violent showers",
    95: "Thunderstorm",
    96: "Thunderstorm with hail",
    99: "Severe thunderstorm",
}
UNKNOWN_CONDITION = "Unknown"

# Gates a location must pass before it is forecast.
MIN_HISTORY_DAYS = 10
MIN_TRAINING_ROWS = 5

# Trend resolution thresholds, in days of date span.
DAILY_MAX_SPAN_DAYS = 60
WEEKLY_MAX_SPAN_DAYS = 400
