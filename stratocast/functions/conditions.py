"""Weather-code decoding."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from stratocast.schemas import UNKNOWN_CONDITION, WEATHER_CODES


def _code_map() -> Column:
    pairs = chain.from_iterable((F.lit(code), F.lit(text)) for code, text in WEATHER_CODES.items())
    return F.create_map(*pairs)


def decode_conditions(code: Column) -> Column:
    """Description of a WMO weather code; ``Unknown`` for an unlisted or null code.

    The dictionary is a literal map, so the lookup is a JVM expression with no join.
    """
    return F.coalesce(F.try_element_at(_code_map(), code.cast("int")), F.lit(UNKNOWN_CONDITION))
