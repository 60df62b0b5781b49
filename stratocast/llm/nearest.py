"""Nearest neighbours by learned partitions.

1. The nearest neighbours of a sample's vectors form a graph. It is cut into equal parts with few links between them.
2. A small classifier learns which part a vector's neighbours lie in. It gives every vector of the table its part.
3. It also names the most probable parts for each query. How many of them are searched is measured on vectors that it
   hasn't learned from, so that the wanted share of true neighbours is found.
4. The vectors of these parts are ranked by their exact distance.

Parts are stored in blocks, and large parts are split over several tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratocast.llm.frames import materialize, per_group
from stratocast.llm.vectors import BLOCK_BYTES, matrix, usual_length

#: Vectors that parts and classifier are learned from at most, and the memory that they may take.
SAMPLE, SAMPLE_BYTES = 12_000, 1 << 26
#: Parts of the table, and the sampled vectors that each has at least.
PARTS, LEAST_PER_PART = 32, 100
#: Links from each vector to its nearest in the graph.
LINKS = 10
#: Share of true neighbours that the searched parts hold.
RECALL = 0.97
#: Vectors of a part that one task searches.
ROWS_PER_TASK = 250_000
#: Vectors whose parts are found together, and neighbours kept in a task before the farthest are dropped.
_AT_ONCE, _HELD = 1 << 16, 1 << 20


class Router(NamedTuple):
    """A linear classifier of vectors into parts, and how many parts a query searches."""

    centre: np.ndarray
    weights: np.ndarray
    searched: int

    def parts(self, vectors: np.ndarray, most: int) -> np.ndarray:
        """The ``most`` likeliest parts of each vector, likeliest first."""
        return np.argsort(-((vectors - self.centre) @ self.weights[:-1] + self.weights[-1]), axis=1, kind="stable")[:, :most]


def _nearest(queries: np.ndarray, vectors: np.ndarray, count: int, own: np.ndarray | None = None) -> np.ndarray:
    """Places of each query's nearest vectors, in no order; ``own`` is the place of the query itself."""
    found, sizes = [], (vectors**2).sum(axis=1)
    for start in range(0, len(queries), 1024):
        far = sizes - 2 * queries[start : start + 1024] @ vectors.T
        if own is not None:
            far[np.arange(len(far)), own[start : start + 1024]] = np.inf
        found.append(np.argpartition(far, count - 1, axis=1)[:, :count])
    return np.concatenate(found)


def _halved(ends: tuple[np.ndarray, np.ndarray], size: int, first: int, draw: np.random.Generator) -> np.ndarray:
    """Splits ``size`` nodes so that ``first`` of them are on one side and few links cross; true on the other side."""
    a, b = np.r_[ends[0], ends[1]], np.r_[ends[1], ends[0]]
    degree = np.bincount(a, minlength=size) + 1e-9
    value = draw.normal(size=size)
    # Averaging over neighbours leaves the slowest change across the graph, and its order splits it best.
    for _ in range(60):
        value = value + np.bincount(a, value[b], size) / degree
        value -= np.average(value, weights=degree)
        value /= np.linalg.norm(value) + 1e-300
    side = np.ones(size, bool)
    side[np.argsort(value, kind="stable")[:first]] = False
    best, fewest = side, np.inf
    for _ in range(30):
        crossing = side[a] != side[b]
        if crossing.sum() >= fewest:
            break
        best, fewest = side.copy(), crossing.sum()
        gain = np.bincount(a, np.where(crossing, 1.0, -1.0), size)
        here, there = (np.flatnonzero(side == s) for s in (False, True))
        here, there = here[np.argsort(-gain[here], kind="stable")], there[np.argsort(-gain[there], kind="stable")]
        pairs = min(len(here), len(there))
        # Half of the pairs that gain, since neighbours that swap together gain nothing.
        swaps = -(-int((gain[here[:pairs]] + gain[there[:pairs]] > 0).sum()) // 2)
        side[here[:swaps]], side[there[:swaps]] = True, False
    return best


def balanced_parts(neighbours: np.ndarray, parts: int, seed: int = 0) -> np.ndarray:
    """The part of each node of a neighbour graph; parts differ in size by few nodes, and few links leave them."""
    found, draw = np.zeros(len(neighbours), int), np.random.default_rng(seed)
    a, b = np.repeat(np.arange(len(neighbours)), neighbours.shape[1]), neighbours.ravel()
    open_parts = [(np.arange(len(neighbours)), 0, parts)]
    while open_parts:
        nodes, first, count = open_parts.pop()
        if count == 1:
            found[nodes] = first
            continue
        place = np.full(len(neighbours), -1)
        place[nodes] = np.arange(len(nodes))
        inside = (place[a] >= 0) & (place[b] >= 0)
        side = _halved((place[a[inside]], place[b[inside]]), len(nodes), len(nodes) * (count // 2) // count, draw)
        open_parts += [(nodes[~side], first, count // 2), (nodes[side], first + count // 2, count - count // 2)]
    return found


def _classifier(vectors: np.ndarray, wanted: np.ndarray, steps: int = 150) -> np.ndarray:
    """Weights and, last, biases of a softmax regression onto the ``wanted`` shares of each part."""
    inputs = np.c_[vectors, np.ones(len(vectors))]
    weights = np.zeros((inputs.shape[1], wanted.shape[1]))
    m, v = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        score = inputs @ weights
        p = np.exp(score - score.max(axis=1, keepdims=True))
        slope = inputs.T @ (p / p.sum(axis=1, keepdims=True) - wanted) / len(inputs) + 1e-5 * weights
        m, v = 0.9 * m + 0.1 * slope, 0.99 * v + 0.01 * slope**2
        weights -= 0.3 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return weights


def fit(sample: np.ndarray, parts: int = PARTS, recall: float = RECALL, seed: int = 0) -> Router:
    """A router learned from half of the distinct vectors of ``sample``; the other half shows how many parts to search."""
    distinct = np.random.default_rng(seed).permutation(np.unique(sample, axis=0))
    learned, held = distinct[::2], distinct[1::2]
    centre, parts = distinct.mean(axis=0), max(1, min(parts, len(learned) // LEAST_PER_PART))
    if parts == 1:
        return Router(centre, np.zeros((sample.shape[1] + 1, 1)), 1)
    neighbours = _nearest(learned, learned, LINKS, np.arange(len(learned)))
    place = balanced_parts(neighbours, parts, seed)
    wanted = np.eye(parts)[np.c_[place, place[neighbours]]].mean(axis=1)
    scale = np.abs(learned - centre).mean() + 1e-300
    weights = _classifier((learned - centre) / scale, wanted)
    weights[:-1] /= scale
    router = Router(centre, weights, parts)
    queries = held[:1000]
    lies_in = router.parts(held, 1)[:, 0][_nearest(queries, held, LINKS, np.arange(len(queries)))]
    place_of = np.argsort(router.parts(queries, parts), axis=1)
    needed = np.sort(np.take_along_axis(place_of, lies_in, axis=1).ravel())
    return router._replace(searched=int(needed[int(np.ceil(recall * len(needed))) - 1]) + 1)


def _usable(vectors: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    entries, places = matrix(vectors, length)
    present = entries.any(axis=1)
    return entries[present], places[present]


def _sample(rows: DataFrame, id: str, vector: str, length: int) -> np.ndarray:
    most = max(1, min(SAMPLE, SAMPLE_BYTES // (8 * length)))
    share = min(1.0, most / max(rows.count(), 1))
    drawn = rows.filter(F.xxhash64(id, F.lit(1)) / F.lit(2.0**64) + 0.5 <= share).select(vector).toArrow()
    return np.concatenate([_usable(chunk, length)[0] for chunk in drawn.column(0).chunks] or [np.empty((0, length))])


def _routed(rows: DataFrame, id: str, vector: str, length: int, router: Router, most: int, name: str) -> DataFrame:
    """Blocks of vectors by part (``part``, ``ids``, ``matrix``), each vector in its ``most`` likeliest parts."""
    arrow = pa.schema([("part", pa.int32()), ("ids", pa.list_(pa.int64())), ("matrix", pa.binary())])
    kind = np.float32 if rows.schema[vector].dataType.elementType.typeName() == "float" else np.float64
    at_once = max(1, BLOCK_BYTES // (np.dtype(kind).itemsize * length))

    def blocks(ids: np.ndarray, vectors: np.ndarray) -> Iterator[pa.RecordBatch]:
        parts = router.parts(vectors, most)
        for part in range(router.weights.shape[1]):
            here = np.flatnonzero((parts == part).any(axis=1))
            for some in (here[i : i + at_once] for i in range(0, len(here), at_once)):
                row = {"part": part, "ids": ids[some], "matrix": vectors[some].astype(kind).tobytes()}
                yield pa.RecordBatch.from_pylist([row], schema=arrow)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, vectors, held = [], [], 0
        for batch in batches:
            entries, places = _usable(batch.column(1), length)
            ids.append(batch.column(0).take(pa.array(places)).to_numpy(zero_copy_only=False))
            vectors.append(entries)
            held += len(entries)
            if held >= _AT_ONCE or held * length * 8 >= BLOCK_BYTES * 16:
                yield from blocks(np.concatenate(ids), np.concatenate(vectors))
                ids, vectors, held = [], [], 0
        if held:
            yield from blocks(np.concatenate(ids), np.concatenate(vectors))

    named = rows.filter(F.col(id).isNotNull()).select(F.col(id).cast("long").alias(id), vector)
    return materialize(named.mapInArrow(run, "part int, ids array<long>, matrix binary"), name)


def _closest(found: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` first (score, id) of each query, in order, of (query, score, id) entries."""
    found = found[np.lexsort((found["id"], found["score"], found["query"]))]
    first = np.flatnonzero(np.r_[True, found["query"][1:] != found["query"][:-1]])
    rank = np.arange(len(found)) - np.repeat(first, np.diff(np.r_[first, len(found)]))
    return found[rank < count]


_FOUND = np.dtype([("query", np.int64), ("score", np.float64), ("id", np.int64)])


def _compared(queries: tuple[np.ndarray, np.ndarray], block: tuple[np.ndarray, np.ndarray], count: int) -> np.ndarray:
    """Each query's nearest vectors within a block, with exact distances. Ties go to smaller ids, also among many copies."""
    order = np.argsort(block[0], kind="stable")
    ids, (vectors, copy_of) = block[0][order], np.unique(block[1][order], axis=0, return_inverse=True)
    # Of copies of one vector only the first ids can be among the nearest; one more stands in for the query itself.
    by_vector = np.argsort(copy_of, kind="stable")
    starts = np.searchsorted(copy_of[by_vector], np.arange(len(vectors) + 1))
    copies = np.minimum(np.diff(starts), count + 1)
    sizes, found = (vectors**2).sum(axis=1), []
    at_once = max(1, (1 << 22) // len(vectors))
    for start in range(0, len(queries[0]), at_once):
        names, wanted = queries[0][start : start + at_once], queries[1][start : start + at_once]
        own = (wanted**2).sum(axis=1)[:, None]
        far = own + sizes - 2 * wanted @ vectors.T
        last = min(count, len(vectors) - 1)
        near = far <= np.partition(far, last, axis=1)[:, last : last + 1] + 1e-12 * (own + sizes)
        q, v = np.nonzero(near)
        score = np.concatenate([np.sqrt(((wanted[q[i : i + at_once]] - vectors[v[i : i + at_once]]) ** 2).sum(axis=1)) for i in range(0, len(q), at_once)])
        several = np.repeat(np.arange(len(q)), copies[v])
        nth = np.arange(len(several)) - np.repeat(np.cumsum(copies[v]) - copies[v], copies[v])
        entries = np.empty(len(several), _FOUND)
        entries["query"], entries["score"], entries["id"] = names[q[several]], score[several], ids[by_vector[starts[v[several]] + nth]]
        found.append(_closest(entries[entries["query"] != entries["id"]], count))
    return np.concatenate(found)


def nearest(rows: DataFrame, queries: DataFrame, count: int = 10, id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``id`` and ``score``, the Euclidean distance, of each query's nearest ``rows``.

    ``queries`` has the columns of ``rows``. A row with the query's own id is no candidate. Ids are whole numbers; ties go to
    the smaller one. Null ids and vectors, zero vectors, those with a null or non-finite entry and those of another length
    than most take no part. Rows that repeat an id and a vector count once. Of fewer rows than ``count`` all are returned; an
    empty table gives an empty result.
    """
    spark, length = rows.sparkSession, usual_length(rows, vector)
    out = f"query_id long, rank int, {id} long, score double"
    if not length or not len(sample := _sample(rows, id, vector, length)):
        return spark.createDataFrame([], out)
    router = fit(sample)
    index = _routed(rows, id, vector, length, router, 1, "vector-parts")
    asked = _routed(queries, id, vector, length, router, router.searched, "vector-queries")

    tasks = F.ceil(F.sum(F.size("ids")) / ROWS_PER_TASK).cast("int")
    split = per_group(index.groupBy("part").agg(tasks.alias("tasks")), "vector-tasks")
    index = index.join(split, "part").select("part", F.pmod(F.xxhash64("ids"), F.col("tasks")).cast("int").alias("task"), "ids", "matrix")
    asked = asked.join(split, "part").select(
        "part", F.explode(F.sequence(F.lit(0), F.col("tasks") - 1)).alias("task"), F.col("ids").alias("names"), F.col("matrix").alias("wanted")
    )
    kind = np.float32 if rows.schema[vector].dataType.elementType.typeName() == "float" else np.float64
    arrow = pa.schema([("query_id", pa.int64()), ("score", pa.float64()), (id, pa.int64())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpacked = lambda ids, packed: (
            ids.values.to_numpy(zero_copy_only=False), np.frombuffer(packed.as_buffer(), kind).reshape(-1, length).astype(np.float64)
        )
        found = np.empty(0, _FOUND)
        batch_of = lambda: pa.RecordBatch.from_arrays([pa.array(found[name]) for name in _FOUND.names], schema=arrow)
        for batch in batches:
            for ids, packed, names, wanted in zip(*batch.columns, strict=True):
                found = np.r_[found, _compared(unpacked(names, wanted), unpacked(ids, packed), count)]
                if len(found) > _HELD and len(found := _closest(found, count)) > _HELD // 2:
                    yield batch_of()
                    found = found[:0]
        if len(found):
            found = _closest(found, count)
            yield batch_of()

    pairs = index.join(asked, ["part", "task"]).select("ids", "matrix", "names", "wanted")
    found = pairs.mapInArrow(search, f"query_id long, score double, {id} long").repartition("query_id").distinct()
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy("score", id)))
    return ranked.filter(F.col("rank") <= count).select("query_id", "rank", id, "score")
