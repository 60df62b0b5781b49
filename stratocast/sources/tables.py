"""Reading the pipeline's tables with explicit schemas, never inferred types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stratocast.schemas import LEDGER_SCHEMA, LOCATIONS_SCHEMA, OBSERVATIONS_SCHEMA, PAYLOADS_SCHEMA

TABLE_SCHEMAS: dict[str, StructType] = {
    "locations": LOCATIONS_SCHEMA,
    "observations": OBSERVATIONS_SCHEMA,
    "payloads": PAYLOADS_SCHEMA,
    "forecasts": LEDGER_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` in a folder of Parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet`` with the table's declared schema.

    Filters and projections applied later reach the Parquet scan as pushed
    filters and a pruned read schema. NaN readings are missing ones.
    """
    return nan_as_missing(spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(tables_dir, name)))


def nan_as_missing(rows: DataFrame) -> DataFrame:
    """``rows`` with null for every NaN."""
    doubles = [f.name for f in rows.schema if f.dataType.typeName() == "double"]
    return rows.withColumns({c: F.nanvl(c, F.lit(None).cast("double")) for c in doubles})


def stream_table(spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet`` as a file stream with the declared schema.

    The file source needs a directory or a glob, so the table's file or folder
    name is given as a one-element glob.
    """
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return nan_as_missing(reader.parquet(f"{tables_dir.rstrip('/')}/{{{name}.parquet}}"))
