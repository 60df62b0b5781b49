"""Forecasts for places that have none of their own, borrowed from the nearest place that does.

The search is an equi-join on cells of space, not a comparison of all places with each other. Places are points on a unit sphere,
cut into cubes at several sizes, each a quarter of the one before. A place first looks for the smallest size at which one of the 27
cubes around it holds a forecast. That forecast is closer than four such cubes are wide, so the 27 cubes of the next larger size
hold every place that could be nearer. On a sphere neither the poles nor the 180° meridian are borders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
#: Cube sizes. The largest spans the sphere, so any forecast is found; the smallest is about 12 km wide.
_SIZES = 6


def distance_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Great-circle distance between two points given in degrees (haversine formula)."""
    lat_a, lon_a, lat_b, lon_b = (F.radians(c) for c in (lat_a, lon_a, lat_b, lon_b))
    half = F.pow(F.sin((lat_b - lat_a) / 2), 2) + F.cos(lat_a) * F.cos(lat_b) * F.pow(F.sin((lon_b - lon_a) / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def _with_cubes(places: DataFrame, size: Column, around: bool) -> DataFrame:
    """``places`` with the ``size`` and ``cube`` they lie in, or once for each of the 27 cubes around them."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    point = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    cubes = places.withColumn("size", size)
    for axis, value in point.items():
        cubes = cubes.withColumn(axis, F.floor(value * F.pow(F.lit(4.0), F.col("size")) / 2))
        if around:
            cubes = cubes.withColumn(axis, F.explode(F.sequence(F.col(axis) - 1, F.col(axis) + 1)))
    return cubes.withColumn("cube", F.struct(*point)).drop(*point)


def forecast_all_places(locations: DataFrame, ledger: DataFrame, as_of) -> DataFrame:
    """The forecast for the day after ``as_of`` at every registered place: its own, or else that of the nearest place with one.

    Of several own forecasts the one made first counts, then the lowest. Equally near places are taken in order of their names. If
    no registered place has a forecast, or a place has no coordinates to search from, ``source`` and the columns after it are null.
    """
    tomorrow = F.date_add(F.lit(as_of).cast("date"), 1)
    first_made = F.min(F.struct("predicted_on", "predicted_temp_c")).getField("predicted_temp_c")
    own = ledger.where(F.col("target_date") == tomorrow).groupBy("location").agg(first_made.alias("predicted_temp_c"))
    places = locations.select("location", "latitude", "longitude").join(own.withColumn("own", F.lit(True)), "location", "left")
    sizes = F.explode(F.sequence(F.lit(0), F.lit(_SIZES - 1)))

    sources = places.where("own").select(
        F.col("location").alias("source"), "latitude", "longitude", "predicted_temp_c"
    )
    sources = _with_cubes(sources, sizes, around=False).withColumnsRenamed({"latitude": "source_lat", "longitude": "source_lon"})
    seekers = places.where("own IS NULL").select("location", "latitude", "longitude")
    near = _with_cubes(seekers, sizes, around=True).join(sources.select("size", "cube").distinct(), ["size", "cube"], "left_semi")
    reach = near.groupBy("location", "latitude", "longitude").agg(F.greatest(F.max("size") - 1, F.lit(0)).alias("reach"))
    km = distance_km(F.col("latitude"), F.col("longitude"), F.col("source_lat"), F.col("source_lon"))
    found = (
        _with_cubes(reach, F.col("reach"), around=True)
        .join(sources, ["size", "cube"])
        .groupBy("location")
        .agg(F.min(F.struct(km.alias("distance_km"), "source", "predicted_temp_c")).alias("nearest"))
    )
    borrowed = seekers.join(found, "location", "left").select(
        "location", tomorrow.alias("target_date"), "nearest.source", "nearest.predicted_temp_c", "nearest.distance_km"
    )
    kept = places.where("own").select(
        "location", tomorrow.alias("target_date"), F.col("location").alias("source"), "predicted_temp_c", F.lit(0.0).alias("distance_km")
    )
    return kept.unionByName(borrowed)


# Cross-check SQL (DuckDB) over views named after the tables: every place compared with every other.
FORECAST_ALL_PLACES_SQL = f"""
WITH own AS (
  SELECT l.*, f.predicted_temp_c FROM locations l JOIN forecasts f ON l.location = f.location AND f.target_date = DATE '2026-01-01'
  QUALIFY row_number() OVER (PARTITION BY l.location ORDER BY f.predicted_on, f.predicted_temp_c) = 1),
pairs AS (
  SELECT l.location, o.location AS source, o.predicted_temp_c,
         CASE WHEN l.location = o.location THEN 0 ELSE 2 * {EARTH_RADIUS_KM} * asin(sqrt(least(1,
           sin(radians(o.latitude - l.latitude) / 2) ** 2
           + cos(radians(l.latitude)) * cos(radians(o.latitude)) * sin(radians(o.longitude - l.longitude) / 2) ** 2))) END AS distance_km
  FROM locations l LEFT JOIN own o ON l.location = o.location OR l.location NOT IN (SELECT location FROM own))
SELECT location, DATE '2026-01-01' AS target_date, source, predicted_temp_c, distance_km FROM pairs
WHERE source IS NOT NULL OR NOT EXISTS (SELECT * FROM own)
QUALIFY row_number() OVER (PARTITION BY location ORDER BY distance_km, source) = 1"""
