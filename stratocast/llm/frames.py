"""DataFrame helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stratocast.sources.storage import work_dir
from stratocast.sources.tables import table_path

#: Slices of the unit interval that a distributed running total is taken over. A group of a billion
#: rows leaves about 250,000 rows in each slice.
SLICES = 4096


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Table ``name`` of a folder of Parquet tables."""
    return spark.read.parquet(table_path(tables_dir, name))


def materialize(frame: DataFrame, name: str) -> DataFrame:
    """``frame`` written once under the shared checkpoint folder and read back.

    Cuts the lineage, so a lost executor costs a re-read and not a recomputation.
    """
    path = work_dir(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


#: Rows of a per-group table (a few hundred bytes each) up to which it is sent to every task.
BROADCAST_GROUPS = 100_000


def per_group(groups: DataFrame, name: str) -> DataFrame:
    """A table with a row per group, computed once and marked for broadcast if it is short.

    Rows then find their group's values where they are, so a group that holds a third of them isn't
    gathered in one task. A longer table is joined by shuffle, where adaptive execution splits such groups.
    """
    groups = materialize(groups, name)
    return F.broadcast(groups) if groups.count() <= BROADCAST_GROUPS else groups


def without(frame: DataFrame, names: Iterable[str]) -> DataFrame:
    """``frame`` without the columns called any of ``names``, in either case."""
    taken = {name.lower() for name in names}
    return frame.select([F.col(f"`{c}`") for c in frame.columns if c.lower() not in taken])


#: Rows computed and handed back together, so that a task holds few texts twice.
ROWS_AT_ONCE = 500


def with_text_columns(
    rows: DataFrame, text: str, added: str, compute: Callable[[], Callable[[str | None], tuple]]
) -> DataFrame:
    """``rows`` with columns computed in Python from each whole text.

    ``text`` names a column, or a field of a struct column as ``column.field``.
    ``added`` is the schema of the new columns, which replace input columns of the same name.
    ``compute`` is called once per task and returns the function applied to each text, so that
    what it prepares (patterns, lookup tables) is built once.
    """
    new = StructType.fromDDL(added)
    kept = [f for f in rows.schema if f.name.lower() not in {n.lower() for n in new.names}]
    arrow = to_arrow_schema(new)
    column, _, field = (text, "", "") if text in rows.columns else text.partition(".")
    place = rows.columns.index(column)
    places = [rows.columns.index(f.name) for f in kept]
    names = [f.name for f in kept] + new.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        one = compute()
        for batch in (b.slice(start, ROWS_AT_ONCE) for b in batches for start in range(0, max(b.num_rows, 1), ROWS_AT_ONCE)):
            texts = batch.column(place).field(field) if field else batch.column(place)
            values = [one(t.as_py()) for t in texts]
            columns = zip(*values, strict=True) if values else [()] * len(arrow)
            made = [pa.array(c, type=f.type) for c, f in zip(columns, arrow, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(i) for i in places] + made, names=names)

    return rows.mapInArrow(run, StructType(kept + new.fields))


def ranked(rows: DataFrame, order: list[str], name: str) -> DataFrame:
    """``rows``, written once, with ``name``: each row's place from 0 in ``order``, nulls first.

    Spark samples the order to cut the rows into even ranges. A row's place within its range is counted as it is written, so
    only the sizes of the ranges are summed up afterwards.
    """
    keys = [F.col(f"`{c}`").asc_nulls_first() for c in order]
    sorted_rows = rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn(name, F.monotonically_increasing_id())
    written = materialize(sorted_rows, "ranked")
    span, within = F.shiftright(name, 33), F.col(name).bitwiseAND(F.lit((1 << 33) - 1))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = written.groupBy(span.alias("_range")).agg(F.count("*").alias("_rows"))
    starts = sizes.select("_range", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    placed = written.withColumn("_range", span).join(per_group(starts, "range-starts"), "_range")
    return placed.withColumn(name, F.col("_start") + within).drop("_range", "_start")


def running_total(rows: DataFrame, group: list[str], position: str, order: list[Column], value: Column, name: str) -> DataFrame:
    """Adds ``name``: the sum of ``value`` over the rows of the group up to and including this one.

    ``position`` is a column from 0 to below 1 that rises with ``order``. Rows are summed within slices
    of it and each slice starts from the total of those before, so no task holds a whole group.
    ``group`` columns must not be null.
    """
    sliced = rows.withColumn("_slice", F.least(F.floor(F.col(position) * SLICES), F.lit(SLICES - 1)).cast("int"))
    totals = sliced.groupBy(*group, "_slice").agg(F.sum(value).alias("_total"))
    before = Window.partitionBy(*group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(*group, "_slice", F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_start"))
    within = Window.partitionBy(*group, "_slice").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (
        sliced.withColumn("_within", F.sum(value).over(within))
        .join(starts, [*group, "_slice"])
        .withColumn(name, F.col("_start") + F.col("_within"))
        .drop("_slice", "_within", "_start")
    )
