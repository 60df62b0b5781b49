"""The forecast ledger as a series of immutable snapshots.

Saving never overwrites: each version is written to a new folder
``v-<number>``, and Spark's commit writes ``_SUCCESS`` only after every data
file of the job is in place. Readers take the newest folder holding
``_SUCCESS``, so they never see a partial ledger, a failed save leaves the
previous version readable, and a save whose input reads the current version
is safe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratocast.schemas import LEDGER_COLUMNS, LEDGER_SCHEMA
from stratocast.sources.storage import exists, list_children

_PREFIX = "v-"
_DIGITS = 10


def _versions(spark: SparkSession, store: str) -> list[int]:
    return sorted(int(n[len(_PREFIX) :]) for n in list_children(spark, store) if n.startswith(_PREFIX) and n[len(_PREFIX) :].isdigit())


def snapshot_path(store: str, version: int) -> str:
    """Folder of one ledger version."""
    return f"{store.rstrip('/')}/{_PREFIX}{version:0{_DIGITS}d}"


def latest_version(spark: SparkSession, store: str) -> int | None:
    """Newest complete version, or None when the store holds none."""
    for version in reversed(_versions(spark, store)):
        if exists(spark, f"{snapshot_path(store, version)}/_SUCCESS"):
            return version
    return None


def read_ledger(spark: SparkSession, store: str, version: int | None = None) -> DataFrame:
    """The newest complete ledger (or ``version``); an empty typed ledger when there is none."""
    if version is None:
        version = latest_version(spark, store)
    if version is None:
        return spark.createDataFrame([], LEDGER_SCHEMA)
    return spark.read.schema(LEDGER_SCHEMA).parquet(snapshot_path(store, version))


def _mark(run: str) -> str:
    """Column of a snapshot that marks the rows a run scored or added. Readers of the ledger don't see it."""
    return f"_own_{run}"


def newest_marked(spark: SparkSession, store: str, run: str, after: int = 0) -> int | None:
    """Newest complete version later than ``after`` that ``run`` saved with marks."""
    for version in reversed(_versions(spark, store)):
        if version <= after:
            return None
        path = snapshot_path(store, version)
        if exists(spark, f"{path}/_SUCCESS") and _mark(run) in spark.read.parquet(path).columns:
            return version
    return None


def read_marked(spark: SparkSession, store: str, version: int, run: str) -> DataFrame:
    """The ledger that ``run`` saved as ``version``, with its marks as ``_own``."""
    return spark.read.parquet(snapshot_path(store, version)).select(*LEDGER_COLUMNS, F.col(f"`{_mark(run)}`").alias("_own"))


def save_ledger(ledger: DataFrame, store: str, marked_by: str | None = None) -> int:
    """Write ``ledger`` as a new complete snapshot and return its version.

    Versions only grow; a folder left by a failed save is skipped, never
    reused or removed. With ``marked_by``, a run's name, the column ``_own`` is
    saved as that run's marks.
    """
    spark = ledger.sparkSession
    existing = _versions(spark, store)
    version = (existing[-1] + 1) if existing else 1
    marks = [F.col("_own").alias(_mark(marked_by))] if marked_by else []
    rows = ledger.select(*[F.col(f.name).cast(f.dataType) for f in LEDGER_SCHEMA.fields], *marks)
    rows.write.mode("errorifexists").parquet(snapshot_path(store, version))
    return version


def _accuracy_path(store: str, version: int) -> str:
    return f"{store.rstrip('/')}/_accuracy/{_PREFIX}{version:0{_DIGITS}d}"


def save_accuracy(by_location: DataFrame, overall: DataFrame, store: str, version: int) -> None:
    """Write a ledger version's accuracy, per location and pooled, beside it."""
    located = by_location.select(F.lit("location").alias("scope"), "location", "mae", "scored")
    pooled = overall.select(F.lit("overall").alias("scope"), F.lit(None).cast("string").alias("location"), "mae", "scored")
    located.unionByName(pooled).write.mode("errorifexists").parquet(_accuracy_path(store, version))


def read_accuracy(spark: SparkSession, store: str, version: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Saved accuracy per location and pooled, of ``version`` or the newest ledger."""
    rows = spark.read.parquet(_accuracy_path(store, version or latest_version(spark, store)))
    by_location = rows.where("scope = 'location'").select("location", "mae", "scored")
    return by_location, rows.where("scope = 'overall'").select("mae", "scored")
