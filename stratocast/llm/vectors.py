"""Tables of vectors packed into matrices, so that tasks work on many vectors at once."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, BinaryType, StructField, StructType

#: Bytes of one packed matrix.
BLOCK_BYTES = 1 << 22


def usual_length(rows: DataFrame, vector: str) -> int:
    """The length that most vectors have, the smaller of equally common ones; 0 without vectors."""
    lengths = rows.select(F.size(vector).alias("length")).filter("length > 0").groupBy("length").count()
    found = lengths.orderBy(F.desc("count"), "length").first()
    return found["length"] if found else 0


def matrix(vectors: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The vectors of this length with finite entries only as rows of doubles, and their places in the array."""
    right = pc.fill_null(pc.equal(pc.list_value_length(vectors), length), False)
    entries = vectors.filter(right).flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, length)
    finite = np.isfinite(entries).all(axis=1)
    return entries[finite], np.flatnonzero(right.to_numpy(zero_copy_only=False))[finite]


def pack(rows: DataFrame, id: str, vector: str, length: int, encode: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """``rows`` as matrices: ``ids`` and ``matrix``, the bytes of what ``encode`` makes of up to ``BLOCK_BYTES`` of vectors.

    ``encode`` gets a matrix of doubles and returns the places of the rows to keep and what to store of each.
    """
    kind = rows.schema[id].dataType
    schema = StructType([StructField("ids", ArrayType(kind)), StructField("matrix", BinaryType())])
    arrow = to_arrow_schema(schema)
    at_once = max(1, BLOCK_BYTES // (8 * length))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(start, at_once) for b in batches for start in range(0, b.num_rows, at_once)):
            entries, places = matrix(batch.column(1), length)
            kept, stored = encode(entries)
            if len(kept):
                ids = batch.column(0).take(pa.array(places[kept]))
                one = pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids).cast(arrow[0].type)
                yield pa.RecordBatch.from_arrays([one, pa.array([stored.tobytes()], pa.binary())], schema=arrow)

    return rows.select(id, vector).mapInArrow(run, schema)
