"""Calendar helpers: UTC stamping, seasonal encoding and trend buckets."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000
_DAYS_PER_YEAR = 365.25


def _epoch_days(ts: Column) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY))


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone.

    Works on epoch microseconds, which do not depend on the session zone.
    """
    return F.date_from_unix_date(_epoch_days(ts).cast("int"))


def utc_time_text(ts: Column) -> Column:
    """UTC time of day of an instant as zero-padded ``HH:MM:SS``; fractions are dropped."""
    seconds = F.floor(F.unix_micros(ts) / F.lit(1_000_000)) - _epoch_days(ts) * F.lit(86_400)
    return F.format_string(
        "%02d:%02d:%02d",
        F.floor(seconds / 3600).cast("int"),
        F.floor((seconds % 3600) / 60).cast("int"),
        (seconds % 60).cast("int"),
    )


def day_of_year(d: Column) -> Column:
    """Day of the year, 1 for 1 January."""
    return F.dayofyear(d)


def doy_sin(d: Column) -> Column:
    """Sine of the day of year on a circle of 365.25 days."""
    return F.sin(F.lit(2 * math.pi) * day_of_year(d) / F.lit(_DAYS_PER_YEAR))


def doy_cos(d: Column) -> Column:
    """Cosine of the day of year on a circle of 365.25 days."""
    return F.cos(F.lit(2 * math.pi) * day_of_year(d) / F.lit(_DAYS_PER_YEAR))


def week_ending(d: Column) -> Column:
    """The Sunday closing the Monday-to-Sunday week of ``d``."""
    return F.next_day(F.date_sub(d, 1), "Sun")


def month_start(d: Column) -> Column:
    """First day of the calendar month of ``d``."""
    return F.trunc(d, "month")
