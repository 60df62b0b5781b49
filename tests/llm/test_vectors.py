"""Whitening against a direct solution, and neighbour search against brute force."""

import numpy as np
import pytest

from stratocast.llm import nearest, whitening

SCHEMA = "vec_id long, embedding array<float>, rank string"
ODD = [(None, [1.0] * 6), (901, None), (902, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (903, [float("nan")] * 6), (904, [float("inf")] * 6), (905, [1.0]), (906, [])]


def _table(spark, vectors, odd=True):
    rows = [(i, [float(x) for x in np.float32(v)], "x") for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows + [(*row, None) for row in ODD[1:] if odd], SCHEMA).repartition(5)


@pytest.mark.parametrize("size", [6, 80])
def test_whitened_equals_a_direct_solution(spark, size):
    draw = np.random.default_rng(3)
    vectors = np.float32(draw.normal(size=(700, size)) * np.linspace(1, 0.3, size) + draw.normal(size=size))
    got = whitening.whitened(_table(spark, vectors)).toPandas().sort_values(["vec_id", "component"])
    x = (np.floor(1024 * vectors.astype(float)) + 100_000).astype(np.int64)
    n, sums = len(x), x.sum(axis=0)
    values, directions = np.linalg.eigh(((n * x - sums) / n).T @ ((n * x - sums) / n) / n)
    values, directions, k = values[::-1], directions[:, ::-1], min(size, 8)
    want = (n * x - sums) / n @ directions[:, :k] / np.sqrt(values[:k])
    have = got.whitened.to_numpy().reshape(n, k)
    assert np.allclose(have * np.sign((have * want).sum(axis=0)), want, atol=1e-10)
    assert (got.deviation.to_numpy()[::k] == ((n * x - sums) ** 2).sum(axis=1)).all() and (got.n == n).all()
    assert np.allclose(got.explained[:k], values[:k] / values.sum(), rtol=1e-10) and got.identity_error.max() < 1e-10


def test_directions_without_variance_are_left_out(spark):
    line = np.outer(np.arange(50), [1.0, 2.0, 0.0, 0.0, 0.0, 0.0])
    assert set(whitening.whitened(_table(spark, line)).toPandas().component) == {1}
    assert whitening.whitened(_table(spark, np.ones((20, 6)))).count() == 0
    assert whitening.whitened(_table(spark, [])).count() == 0
    assert whitening.whitened(_table(spark, [], odd=False)).count() == 0


def test_far_vectors_have_no_deviation(spark):
    got = whitening.whitened(_table(spark, [[3e6 * i, 0, 0, 0, 0, i % 2] for i in range(2000)])).toPandas()
    assert got.deviation.isna().any() and got.whitened.notna().all()


def _brute(vectors, query, count):
    apart = np.sqrt(((vectors - vectors[query]) ** 2).sum(axis=1))
    order = np.lexsort((np.arange(len(vectors)), apart))
    return [(i, apart[i]) for i in order if i != query][:count]


def _found(spark, vectors, count=10):
    rows = _table(spark, vectors)
    found = {}
    for r in sorted(nearest.nearest(rows, rows.filter("vec_id % 100 = 0"), count).collect()):
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    return found


def test_few_vectors_are_searched_whole(spark):
    """Whole numbers and copies make many ties; a third of the rows are one vector."""
    vectors = np.random.default_rng(5).integers(-1, 2, size=(900, 6)).astype(float)
    vectors[::3] = [1, 0, 0, 1, 0, 0]
    got = _found(spark, vectors)
    present = np.flatnonzero(vectors.any(axis=1))
    assert got.keys() == {i for i in present if i % 100 == 0}
    for query, found in got.items():
        want = _brute(vectors[present], np.searchsorted(present, query), 10)
        assert [(i, pytest.approx(s)) for i, s in found] == [(present[i], s) for i, s in want]


def test_recall_over_several_parts(spark, monkeypatch):
    monkeypatch.setattr(nearest, "ROWS_PER_TASK", 500)
    draw = np.random.default_rng(7)
    vectors = np.float32(draw.normal(size=(60, 16))[draw.integers(0, 60, 6000)] + 0.3 * draw.normal(size=(6000, 16))).astype(float)
    router = nearest.fit(vectors)
    assert router.weights.shape[1] > 10 and router.searched < router.weights.shape[1] / 2
    got = _found(spark, vectors)
    right = [len({i for i, _ in found} & {i for i, _ in _brute(vectors, query, 10)}) for query, found in got.items()]
    assert len(right) == 60 and sum(right) >= 0.95 * 600


def test_parts_are_balanced_and_keep_neighbours_together():
    draw = np.random.default_rng(1)
    group = draw.integers(0, 8, 1600)
    vectors = 20 * np.eye(8)[group] + draw.normal(size=(1600, 8))
    neighbours = nearest._nearest(vectors, vectors, 10, np.arange(1600))
    part = nearest.balanced_parts(neighbours, 8)
    assert np.bincount(part).min() == np.bincount(part).max() == 200
    assert (part[neighbours] == part[:, None]).mean() > 0.9


def test_fewer_candidates_than_asked_for(spark):
    assert _found(spark, [[1, 0, 0, 0, 0, 0], [0, 1, 0, 0, 0, 0], [0, 0, 0, 0, 0, 0]]) == {0: [(1, pytest.approx(2**0.5))]}
    assert _found(spark, []) == {}
