"""Builders for small invented tables used by the unit tests."""

from __future__ import annotations

import datetime as dt

from stratocast.schemas import LEDGER_SCHEMA, OBSERVATIONS_SCHEMA, PAYLOADS_SCHEMA

D0 = dt.date(2024, 1, 1)


def obs(date, time="06:00:00", location="Alpha, North", t=10.0, conditions="Clear sky", **readings):
    """One observation row; readings default to complete, plausible values."""
    values = {
        "feels_like_c": t - 1 if t is not None else None,
        "humidity_pct": 50.0,
        "wind_speed_kmh": 10.0,
        "precipitation_mm": 0.0,
        "day_min_c": (t - 5) if t is not None else None,
        "day_max_c": (t + 5) if t is not None else None,
    }
    values.update(readings)
    return (
        date,
        time,
        location,
        t,
        values["feels_like_c"],
        values["humidity_pct"],
        values["wind_speed_kmh"],
        values["precipitation_mm"],
        values["day_min_c"],
        values["day_max_c"],
        conditions,
    )


def series_rows(temps, location="Alpha, North", start=D0, conditions="Clear sky"):
    """One reading per consecutive day with the given temperatures."""
    return [obs(start + dt.timedelta(days=i), location=location, t=t, conditions=conditions) for i, t in enumerate(temps)]


def observations(spark, rows):
    return spark.createDataFrame(rows, OBSERVATIONS_SCHEMA)


def ledger(spark, rows):
    return spark.createDataFrame(rows, LEDGER_SCHEMA)


def payloads(spark, rows):
    return spark.createDataFrame(rows, PAYLOADS_SCHEMA)
