"""The append-only observation log.

Each append writes new files next to the existing ones and never rewrites
earlier appends; Spark's commit protocol makes an append visible only when
all of its files are written. Files are never split by location, so a busy
station cannot create one huge folder. Each append covers a short stretch of
dates, so Parquet row-group statistics let date filters skip older files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratocast.schemas import OBSERVATION_COLUMNS, OBSERVATIONS_SCHEMA
from stratocast.sources.storage import exists


def append_observations(batch: DataFrame, log_path: str) -> None:
    """Append a batch of log rows in the fixed 11-column order; repeats are kept."""
    rows = batch.select(*[F.col(f.name).cast(f.dataType) for f in OBSERVATIONS_SCHEMA.fields])
    rows.sortWithinPartitions("date").write.mode("append").parquet(log_path)


def read_log(spark: SparkSession, log_path: str) -> DataFrame:
    """The log in its 11-column order; an empty typed table before the first append."""
    if not exists(spark, log_path):
        return spark.createDataFrame([], OBSERVATIONS_SCHEMA)
    return spark.read.schema(OBSERVATIONS_SCHEMA).parquet(log_path).select(*OBSERVATION_COLUMNS)
