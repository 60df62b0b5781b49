"""Whitening of vectors by Chebyshev-filtered subspace iteration.

The leading eigenvectors of the covariance V = XᵀX / n (X centred) span the directions kept. V itself is never formed:
a pass over the data gives V Q for a few columns Q. A Chebyshev polynomial of V, built by its recurrence with one pass per
degree, damps the part of the spectrum that isn't wanted. QR and Rayleigh-Ritz then give the best
eigenvectors within the subspace, and their residuals certify them or ask for another round.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from stratocast.llm.frames import materialize
from stratocast.llm.vectors import pack, usual_length

#: Entries are rounded down to multiples of 1 / SCALE and moved by OFFSET, so that their sums are exact.
SCALE, OFFSET = 1024, 100_000
#: Largest size of a rounded entry; those beyond it count as this, so that sums fit a long.
_MOST = 2.0**32
COMPONENTS = 8
#: Columns of the subspace for each wanted component. More columns need fewer passes, each with more work.
COLUMNS_PER_COMPONENT = 4
#: Residual of an eigenvector, relative to the largest eigenvalue, at which it is certified.
CERTIFIED = 1e-14
#: Passes of a round at most, and the growth of the largest eigenvalue's part that ends a round before.
MOST_DEGREE, MOST_GROWTH = 12, 1e7
MOST_ROUNDS = 100

Product = Callable[[np.ndarray], np.ndarray]


class Whitening(NamedTuple):
    """What a whitening needs: rows, their sums, eigenvectors as columns, eigenvalues, the trace and the measured error."""

    n: int
    sums: np.ndarray
    vectors: np.ndarray
    values: np.ndarray
    trace: float
    identity_error: float


def _lowest(product: Product, size: int, steps: int = 8) -> float:
    """A value below nearly all of the spectrum, by a few Lanczos steps."""
    q = np.random.default_rng(1).normal(size=size)
    basis, alphas, betas = [q / np.linalg.norm(q)], [], []
    for _ in range(min(steps, size)):
        w = product(basis[-1][:, None])[:, 0]
        alphas.append(w @ basis[-1])
        for b in basis * 2:
            w = w - (w @ b) * b
        betas.append(np.linalg.norm(w))
        if betas[-1] <= 1e-10 * abs(alphas[0]):
            break
        basis.append(w / betas[-1])
    ritz = np.linalg.eigvalsh(np.diag(alphas) + np.diag(betas[:-1], 1) + np.diag(betas[:-1], -1))
    return max(0.0, ritz[0] - betas[-1])


def leading_eigenvectors(product: Product, size: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors of a positive semi-definite matrix known by its products."""
    columns = min(size, wanted * COLUMNS_PER_COMPONENT)
    low = _lowest(product, size) if columns < size else 0.0
    q = np.linalg.qr(np.random.default_rng(0).normal(size=(size, columns)))[0]
    image, best = product(q), np.inf
    for _ in range(MOST_ROUNDS):
        inner = q.T @ image
        values, turn = np.linalg.eigh((inner + inner.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        q, image = q @ turn, image @ turn
        residual = np.linalg.norm(image - q * values, axis=0)[:wanted].max() / max(values[0], 1e-300)
        # Below a millionth of a millionth only rounding is left, which further rounds don't lower.
        if residual <= CERTIFIED or residual <= 1e-12 and residual > best / 2 or columns == size:
            return values[:wanted], q[:, :wanted]
        best = min(best, residual)
        # Eigenvalues between low and high are damped.
        high = max(values[-1], low + 1e-12 * values[0])
        centre, half = (high + low) / 2, (high - low) / 2
        reach = max((values[0] - centre) / half, 1 + 1e-9)
        degree = int(np.clip(np.log(MOST_GROWTH) / np.arccosh(reach), 1, MOST_DEGREE))
        before, now = q, (image - centre * q) / half
        for _ in range(degree - 1):
            before, now = now, 2 * (product(now) - centre * now) / half - before
        q = np.linalg.qr(now)[0]
        image = product(q)
    raise ArithmeticError(f"eigenvectors not certified after {MOST_ROUNDS} rounds; residual {best}")


def _rounded(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.arange(len(entries)), np.clip(np.floor(entries * SCALE) + OFFSET, -_MOST, _MOST).astype(np.int64)


def _summed(blocks: DataFrame, length: int, width: int, kind: str, partial: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all blocks of ``partial``, a ``length`` by ``width`` matrix for each, added up by Spark."""
    names = [f"v{i}" for i in range(width)]
    arrow = pa.schema([("dimension", pa.int32()), *((name, pa.int64() if kind == "long" else pa.float64()) for name in names)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for packed in batch.column(0):
                part = partial(np.frombuffer(packed.as_buffer(), np.int64).reshape(-1, length))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(length, dtype=np.int32)), *map(pa.array, total.T)], schema=arrow)

    parts = blocks.select("matrix").mapInArrow(run, f"dimension int, {', '.join(f'{name} {kind}' for name in names)}")
    rows = parts.groupBy("dimension").agg(*(F.sum(name).alias(name) for name in names)).collect()
    return np.array([row[1:] for row in sorted(rows)])


def fit(blocks: DataFrame, length: int, components: int = COMPONENTS) -> Whitening:
    """The whitening of packed vectors onto their leading ``components``; directions without variance are left out."""
    n = blocks.agg(F.sum(F.size("ids"))).first()[0]
    sums = _summed(blocks, length, 1, "long", lambda x: x.sum(axis=0)[:, None])[:, 0]
    centred = lambda x: (n * x - sums) / n

    def product(q: np.ndarray) -> np.ndarray:
        return _summed(blocks, length, q.shape[1], "double", lambda x: (c := centred(x)).T @ (c @ q)) / n

    trace = _summed(blocks, length, 1, "double", lambda x: (centred(x) ** 2).sum(axis=0)[:, None]).sum() / n
    values, vectors = leading_eigenvectors(product, length, min(components, length))
    varied = values > 1e-12 * max(trace, 1e-300)
    values, vectors = values[varied], vectors[:, varied]
    scaled = vectors / np.sqrt(values)
    error = np.abs(scaled.T @ product(scaled) - np.eye(len(values))).max() if len(values) else 0.0
    return Whitening(n, sums, vectors, values, trace, float(error))


def whitened(rows: DataFrame, id: str = "vec_id", vector: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """One row per vector and component: ``id``, ``component`` (from 1), ``whitened``, and how the fit turned out.

    ``deviation`` is the exact squared distance from the mean, times the squared number ``n`` of vectors (null where that
    outgrows a long). ``explained`` is the component's share of all variance, ``identity_error`` the largest deviation of the
    whitened values' covariance from the identity. Null vectors, those with a null or non-finite entry, and those of another
    length than most take no part. Repeated rows all count. Without vectors, or without variance, the result is empty.
    """
    kind = rows.schema[id].dataType
    empty = "component int, n long, deviation long, whitened double, explained double, identity_error double"
    out = StructType([StructField(id, kind), *StructType.fromDDL(empty)])
    length = usual_length(rows, vector)
    blocks = materialize(pack(rows, id, vector, length, _rounded), "vectors") if length else None
    if blocks is None or blocks.isEmpty():
        return rows.sparkSession.createDataFrame([], out)
    model = fit(blocks, length, components)
    projection = model.vectors / np.sqrt(model.values)
    schema = StructType([StructField(id, kind), StructField("deviation", LongType()), StructField("whitened", ArrayType(DoubleType()))])
    arrow = to_arrow_schema(schema)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, packed in zip(batch.column(0), batch.column(1), strict=True):
                apart = model.n * np.frombuffer(packed.as_buffer(), np.int64).reshape(-1, length) - model.sums
                far = (apart.astype(float) ** 2).sum(axis=1) >= 2.0**63 * (1 - 1e-9)
                values = pa.array((apart / model.n @ projection).ravel())
                places = pa.array(np.arange(len(apart) + 1, dtype=np.int32) * projection.shape[1])
                lists = pa.ListArray.from_arrays(places, values).cast(arrow[2].type)
                yield pa.RecordBatch.from_arrays([ids.values, pa.array((apart * apart).sum(axis=1), mask=far), lists], schema=arrow)

    shares = F.array(*(F.lit(float(v / model.trace)) for v in model.values)).cast("array<double>")
    each = blocks.mapInArrow(project, schema).select(id, "deviation", F.posexplode("whitened").alias("place", "whitened"))
    return each.select(
        id, (F.col("place") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, "place").alias("explained"), F.lit(model.identity_error).alias("identity_error"),
    )
