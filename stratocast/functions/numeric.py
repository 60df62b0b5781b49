"""Numeric helpers for forecast errors."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round2(value: Column) -> Column:
    """Round to hundredths, as forecasts and errors are stored."""
    return F.round(value, 2)


def absolute_error(predicted: Column, actual: Column) -> Column:
    """``|predicted - actual|`` rounded to hundredths; null when either side is null."""
    return round2(F.abs(predicted - actual))
