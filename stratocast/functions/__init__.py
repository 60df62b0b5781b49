"""Column expressions: built-in Spark functions only, so they stay inside whole-stage codegen."""

from stratocast.functions.conditions import decode_conditions
from stratocast.functions.numeric import absolute_error, round2
from stratocast.functions.payload import (
    current_reading,
    daily_first,
    only_object,
    parse_enclosed,
)
from stratocast.functions.time import (
    day_of_year,
    doy_cos,
    doy_sin,
    month_start,
    utc_date,
    utc_time_text,
    week_ending,
)

__all__ = [
    "absolute_error",
    "current_reading",
    "daily_first",
    "day_of_year",
    "decode_conditions",
    "doy_cos",
    "doy_sin",
    "month_start",
    "only_object",
    "parse_enclosed",
    "round2",
    "utc_date",
    "utc_time_text",
    "week_ending",
]
