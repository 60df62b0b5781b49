"""Parsing provider payloads with Spark's VARIANT type.

A body is parsed once into a VARIANT; every reading is then a typed path
lookup in the JVM. VARIANT keeps the difference between a key that is absent
(SQL NULL from the lookup) and an explicit JSON ``null`` (a variant null),
which the reject rules need and a struct schema would lose.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

# Keys a usable payload must carry.
CURRENT_KEYS = {
    "temperature_c": "temperature_2m",
    "feels_like_c": "apparent_temperature",
    "humidity_pct": "relative_humidity_2m",
    "wind_speed_kmh": "wind_speed_10m",
    "precipitation_mm": "precipitation",
}
CODE_KEY = "weather_code"
DAILY_MIN_KEY = "temperature_2m_min"
DAILY_MAX_KEY = "temperature_2m_max"


# Ends the array that a body is parsed in. Drawn anew by each process, so that no body can hold it.
_END = uuid.uuid4().hex


def parse_enclosed(body: Column) -> Column:
    """VARIANT of the body as the first element of an array that ends with a marker.

    The parser ignores what follows a complete value. In an array, text after
    the body's object breaks the parse or moves the marker. The two anchored
    patterns reject a top-level array or scalar.
    """
    looks_like_object = F.regexp_like(body, F.lit(r"^\s*\{")) & F.regexp_like(body, F.lit(r"\}\s*$"))
    return F.when(looks_like_object, F.try_parse_json(F.concat(F.lit("["), body, F.lit(f',"{_END}"]'))))


def only_object(enclosed: Column) -> Column:
    """The body of ``parse_enclosed`` if it is exactly one JSON object; NULL for anything else."""
    alone = (F.try_variant_get(enclosed, "$[1]", "string") == _END) & F.try_variant_get(enclosed, "$[2]", "variant").isNull()
    return F.when(alone, F.try_variant_get(enclosed, "$[0]", "variant"))


def has_path(v: Column, path: str) -> Column:
    """True when the key exists, even with an explicit JSON null value."""
    return F.try_variant_get(v, path, "variant").isNotNull()


def current_reading(v: Column, key: str, type_: str = "double") -> Column:
    """A ``current`` reading of the parsed body as ``type_``; NULL when absent or JSON null."""
    return F.try_variant_get(v, f"$.current.{key}", type_)


def daily_first(v: Column, key: str) -> Column:
    """First element of a daily array as a double; NULL when absent, empty or null."""
    return F.try_variant_get(v, f"$.daily.{key}[0]", "double")


def daily_size(v: Column, key: str) -> Column:
    """Length of a daily array; NULL when absent or not an array."""
    return F.array_size(F.try_variant_get(v, f"$.daily.{key}", "array<variant>"))


def required_paths() -> list[str]:
    """Paths a usable payload must carry: six current readings and two daily arrays."""
    return [f"$.current.{k}" for k in (*CURRENT_KEYS.values(), CODE_KEY)] + [
        f"$.daily.{DAILY_MIN_KEY}",
        f"$.daily.{DAILY_MAX_KEY}",
    ]
