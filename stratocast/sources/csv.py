"""CSV interchange for the observation log and the forecast ledger.

Files carry a header line; fields holding a comma, quote or line break are
quoted with inner quotes doubled; empty fields are nulls. Reads always use the
declared schema, never inferred types, and an absent path is an empty table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stratocast.schemas import LEDGER_SCHEMA, OBSERVATION_COLUMNS, OBSERVATIONS_SCHEMA, READING_COLUMNS
from stratocast.sources.log import read_log
from stratocast.sources.storage import exists

_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "dateFormat": "yyyy-MM-dd",
    "mode": "FAILFAST",
    "enforceSchema": "false",
}


def read_csv(spark: SparkSession, path: str, schema: StructType, multi_line: bool = True) -> DataFrame:
    """Typed rows from a CSV file or folder; an empty typed table when ``path`` is absent.

    Fields may hold line breaks. Where none does, ``multi_line=False`` lets several tasks share a large file.
    """
    if not exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.options(multiLine=multi_line, **_CSV_OPTIONS).schema(schema).csv(path)


def scan_history_csv(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """The observation log kept as CSV."""
    return read_csv(spark, path, OBSERVATIONS_SCHEMA, multi_line)


def scan_ledger_csv(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """The forecast ledger kept as CSV; empty fields are nulls, never 0 or NaN."""
    return read_csv(spark, path, LEDGER_SCHEMA, multi_line)


def write_csv(df: DataFrame, path: str, line_sep: str = "\n", mode: str = "errorifexists") -> None:
    """Write ``df`` as CSV with a header per file; ``line_sep`` is ``\\r\\n`` for the log."""
    (
        df.write.mode(mode)
        .option("header", "true")
        .option("escape", '"')
        .option("quote", '"')
        .option("quoteAll", "false")
        .option("lineSep", line_sep)
        .option("dateFormat", "yyyy-MM-dd")
        .option("emptyValue", "")
        .option("nullValue", "")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
#: Column of imported log rows that names their file. Readers of the log don't see it.
_IMPORTED = "_imported_from"


def classify_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of the CSV logs under ``path`` but each file's header: ``file``, ``line``, ``reason`` and the 11 log columns.

    ``reason`` is null for a good line, else ``field_count``, ``bad_date`` or ``bad_reading``, the first that applies. A header
    that comes again within a file has ``repeated_header``. Empty readings and NaN are nulls. A field can't hold a line break here, so that one
    broken line never swallows the next and several tasks can share a large file.
    """
    lines = spark.read.text(path).select(F.col("_metadata.file_path").alias("file"), F.col("value").alias("line"))
    header = F.col("reason").eqNullSafe("repeated_header")
    # Headers are read again on their own, so that only they are numbered; no other line holds all column names.
    headers = _judged(lines.where(F.col("line").contains(OBSERVATION_COLUMNS[1]))).where(header)
    numbered = headers.withColumn("_n", F.row_number().over(Window.partitionBy("file").orderBy("line")))
    return _judged(lines).where(~header).unionByName(numbered.where("_n > 1").drop("_n"))


def _judged(lines: DataFrame) -> DataFrame:
    """``lines`` with their ``reason`` and the 11 log columns; every header has ``repeated_header``.

    The result is the output of a one-element ``explode``. Filters on the reason can't be pushed below it, so a line is split
    and judged once and not again for each field that they look at.
    """
    text = ", ".join(f"{c} string" for c in OBSERVATION_COLUMNS)
    options = {"quote": '"', "escape": '"', "mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_broken"}
    fields = lines.withColumn("_f", F.from_csv("line", f"{text}, _broken string", options))
    names = F.array(*[F.lit(c) for c in OBSERVATION_COLUMNS])
    found = F.transform(F.array(*[F.col(f"_f.{c}") for c in OBSERVATION_COLUMNS]), lambda v: F.trim(F.regexp_replace(v, "^\ufeff", "")))
    is_header = F.col("line").contains(OBSERVATION_COLUMNS[1]) & (found == names)
    date = F.when(F.col("_f.date").rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.col("_f.date").try_cast("date"))
    readings = F.array(*[F.col(f"_f.{c}") for c in READING_COLUMNS])
    numbers = F.transform(readings, lambda v: F.when(v.rlike(_NUMBER), v.try_cast("double")))
    bad_reading = F.size(F.filter(readings, lambda v: v != "NaN")) > F.size(F.filter(numbers, F.isnotnull))
    reason = (
        F.when(is_header, "repeated_header")
        .when((F.trim("line") == "") | F.col("_f._broken").isNotNull(), "field_count")
        .when(date.isNull(), "bad_date")
        .when(bad_reading, "bad_reading")
    )
    texts = [F.col(f"_f.{c}").alias(c) for c in OBSERVATION_COLUMNS if c not in ("date", *READING_COLUMNS)]
    judged = fields.select("file", "line", F.struct(reason.alias("reason"), date.alias("date"), *texts, numbers.alias("_numbers")).alias("_judged"))
    judged = judged.select("file", "line", F.explode(F.array("_judged")).alias("_judged")).select("file", "line", "_judged.*")
    return judged.withColumns({c: F.col("_numbers")[n] for n, c in enumerate(READING_COLUMNS)}).select("file", "line", "reason", *OBSERVATION_COLUMNS)


def import_csv_log(spark: SparkSession, path: str, log_path: str, aside_path: str) -> DataFrame:
    """Append the good lines of the CSV logs under ``path`` to the observation log and set the others aside; returns the log.

    Lines set aside keep their text, with ``file`` and ``reason``. A file's rows carry its name within the log, written in the same
    commit, so a file that was imported before adds nothing, even if the earlier run stopped half way. A file is known by its path.
    """
    lines = classify_lines(spark, path)

    def not_in(rows: DataFrame, folder: str, column: str) -> DataFrame:
        if not exists(spark, folder):
            return rows
        known = spark.read.schema(f"{column} string").parquet(folder).select(F.col(column).alias("file")).distinct()
        return rows.join(known, "file", "left_anti")

    bad = lines.where(F.col("reason").isNotNull()).select("file", "line", "reason")
    not_in(bad, aside_path, "file").write.mode("append").parquet(aside_path)
    good = not_in(lines.where(F.col("reason").isNull()), log_path, _IMPORTED)
    good.select(*OBSERVATION_COLUMNS, F.col("file").alias(_IMPORTED)).write.mode("append").parquet(log_path)
    return read_log(spark, log_path)
