"""Many trees of a forest grown together, level by level.

Each tree learns from its own bootstrap sample, so a row has one copy per tree. All open nodes of all trees stand one after
the other, and a level's splits are found with a few running sums over them instead of a few per node. Per numeric column the
copies stay in sorted order; a number packs a copy's rank in the column with its own number. At the roots all trees share
one order, so nothing is packed there.

Targets are whole steps. Sums over them are exact, so that columns which part a node's rows alike tie, in whatever order
their values were added up.
"""

from __future__ import annotations

import sys

import numpy as np
from pyspark import cloudpickle

#: Trees grown at once: enough to spare calls, few enough to bound a task's memory.
TREES_AT_ONCE = 100
# Relative difference below which two scores count as tied.
_TIE = 1e-12
# Score of a split that parts a node's rows without lowering its squared error.
_NO_FALL = 1e-30


def whole_steps(y: np.ndarray) -> np.ndarray | None:
    """Targets as whole numbers from 0: exactly if they have up to four decimals, else in steps of a 2**24th of their range.

    None where a history is too long for exact sums, which takes decades.
    """
    for scale in (1.0, 10.0, 100.0, 1000.0, 10000.0):
        steps = np.rint(y * scale)
        if (steps / scale == y).all():
            steps -= steps.min()
            break
    else:
        steps = np.rint((y - y.min()) * (2.0**24 / (y.max() - y.min())))
    return steps if steps.max() * float(len(y)) ** 2 < 2.0**52 else None


def exclusive_columns(Z: np.ndarray, binary: int) -> int:
    """How many of the last ``binary`` columns of 0 and 1 can share one code per row, because no row has two of them."""
    taken, count = np.zeros(Z.shape[1], bool), 0
    while count < min(binary, len(Z) - 1) and not (taken & (Z[-1 - count] > 0)).any():
        taken |= Z[-1 - count] > 0
        count += 1
    return count


def _score(apart: np.ndarray, spread: np.ndarray) -> np.ndarray:
    """How much a split lowers the squared error, up to a factor of the node, from its left side's distance and both weights."""
    score = np.square(apart)
    score += _NO_FALL
    score /= spread
    return score


class Forest:
    """A location's training rows, prepared for growing trees.

    ``Z`` holds the columns as (columns x rows), the last ``binary`` of them 0 and 1 only; ``steps`` the targets from ``whole_steps``.
    """

    def __init__(self, Z: np.ndarray, binary: int, y: np.ndarray, steps: np.ndarray):
        self.Z, self.y, self.steps, self.n = Z, y, steps, Z.shape[1]
        self.codes = exclusive_columns(Z, binary)
        self.sorted = len(Z) - self.codes
        coded = Z[self.sorted :]
        self.code = np.where(coded.any(axis=0), coded.argmax(axis=0), self.codes) if self.codes else np.zeros(self.n, int)
        self.order = np.argsort(Z[: self.sorted], axis=1, kind="stable")
        values = np.take_along_axis(Z[: self.sorted], self.order, axis=1)
        changes = values[:, 1:] != values[:, :-1]
        self.rank = np.zeros(self.order.shape, np.int64)
        np.cumsum(changes, axis=1, out=self.rank[:, 1:])
        # Places in each sorted column after which the value changes.
        self.changes = [np.flatnonzero(column) for column in changes]

    def predictions(self, weights: np.ndarray, tie_keys: np.ndarray, asked: np.ndarray) -> np.ndarray:
        """(trees x columns of ``asked``): the value each tree gives each one. Only branches that one of them falls into are grown."""
        parts = range(0, len(weights), TREES_AT_ONCE)
        return np.vstack([_Trees(self, weights[a : a + TREES_AT_ONCE], tie_keys[a : a + TREES_AT_ONCE], asked).grow().values for a in parts])

    def falls(self, weights: np.ndarray, tie_keys: np.ndarray) -> np.ndarray:
        """(trees x columns): the fall in squared error at all splits on each column, in squared steps. Trees are grown whole."""
        parts = range(0, len(weights), TREES_AT_ONCE)
        return np.vstack([_Trees(self, weights[a : a + TREES_AT_ONCE], tie_keys[a : a + TREES_AT_ONCE]).grow().falls for a in parts])


class _Trees:
    """Some trees while they grow. Nodes are numbered within the current level; ``copies`` lists their rows' copies node by node."""

    def __init__(self, forest: Forest, weights: np.ndarray, tie_keys: np.ndarray, asked: np.ndarray | None = None):
        self.forest, self.tie_keys, self.asked = forest, tie_keys, asked
        trees, n = weights.shape
        self.weight, self.step, self.code = weights.ravel(), np.tile(forest.steps, trees), np.tile(forest.code, trees)
        self.low = (1 << (trees * n).bit_length()) - 1
        self.packed = None
        self.copies, self.sizes, self.tree = np.flatnonzero(self.weight), np.count_nonzero(weights, axis=1), np.arange(trees)
        self.pair, self.side = np.zeros(trees * n, complex), np.zeros(trees * n, np.int8)
        self.falls = np.zeros((trees, len(forest.Z)))
        if asked is not None:
            self.values = np.zeros((trees, asked.shape[1]))
            self.waiting = np.arange(self.values.size)
            self.at = self.waiting // asked.shape[1]

    def grow(self) -> _Trees:
        depth = 0
        while self.sizes.size:
            self._split_level(depth)
            depth += 1
        return self

    def _answer(self, ended: np.ndarray, means: np.ndarray) -> None:
        """Give the asked rows in ``ended`` nodes their value."""
        done = ended[self.at]
        self.values.ravel()[self.waiting[done]] = means[self.at[done]]
        self.waiting, self.at = self.waiting[~done], self.at[~done]

    def _split_level(self, depth: int) -> None:
        forest, copies, sizes = self.forest, self.copies, self.sizes
        nodes, n = len(sizes), forest.n
        starts = np.cumsum(sizes) - sizes
        inside = np.repeat(np.arange(nodes), sizes)
        weight, step = self.weight[copies], self.step[copies]
        total, summed = np.add.reduceat(weight, starts), np.add.reduceat(weight * step, starts)
        # Each copy's weighted distance from its node's mean, times the node's weight, to stay whole.
        apart = weight * (step * total[inside] - summed[inside])
        self.pair.real[copies], self.pair.imag[copies] = apart, weight
        best, cut = self._root_cuts(total) if self.packed is None else self._cuts(starts, inside, total)
        if forest.codes:
            shape, cell = (nodes, forest.codes + 1), inside * (forest.codes + 1) + self.code[copies]
            ones, far = (np.bincount(cell, v, nodes * shape[1]).reshape(shape)[:, :-1].T for v in (weight, apart))
            spread = ones * (total - ones)
            best = np.vstack([best, np.where(spread > 0, _score(far, np.maximum(spread, 1.0)), 0.0)])
        best[(best > 0) & (best < 0.5 / total**2)] = _NO_FALL
        top = best.max(axis=0)
        tied = best >= top * (1 - _TIE)
        column = (np.cumsum(tied, axis=0) > self.tie_keys[self.tree, depth] % tied.sum(axis=0)).argmax(axis=0)
        split, threshold = top > 0, np.full(nodes, 0.5)
        numeric = np.flatnonzero(split & (column < forest.sorted))
        if numeric.size:
            low, high = cut(column, numeric)
            middle = (low + high) / 2.0
            threshold[numeric] = np.where(middle == high, low, middle)

        over = forest.Z[column[inside], copies % n] > threshold[inside]
        child = inside + nodes * over
        wanted = np.tile(split, 2)
        if self.asked is None:
            np.add.at(self.falls, (self.tree[split], column[split]), np.where(top > _NO_FALL, top, 0.0)[split] / total[split])
        else:
            if not split.all():
                self._answer(~split, np.add.reduceat(weight * forest.y[copies % n], starts) / total)
            row = self.waiting % self.asked.shape[1]
            self.at = self.at + nodes * (self.asked[column[self.at], row] > threshold[self.at])
            wanted &= np.bincount(self.at, minlength=2 * nodes) > 0
        # All left children come first, then all right ones.
        moved, sizes = np.r_[copies[~over], copies[over]], np.bincount(child, minlength=2 * nodes)
        full = np.flatnonzero(sizes)
        starts, step = (np.cumsum(sizes) - sizes)[full], self.step[moved]
        mixed = np.zeros(2 * nodes, bool)
        mixed[full] = np.minimum.reduceat(step, starts) < np.maximum.reduceat(step, starts)
        if self.asked is not None:
            pure = np.zeros(2 * nodes)
            pure[full] = forest.y[moved[starts] % n]
            self._answer(~mixed, pure)
        kept = wanted & mixed
        if self.asked is not None:
            self.at = (np.cumsum(kept) - 1)[self.at]
        self.side[copies] = kept[child] * (1 + over)
        if kept.any():
            self._keep_sides()
        self.copies, self.sizes, self.tree = moved[np.repeat(kept, sizes)], sizes[kept], np.tile(self.tree, 2)[kept]

    def _keep_sides(self) -> None:
        """Sort the packed copies into the next level's nodes and drop those of finished ones."""
        forest = self.forest
        if self.packed is None:
            trees, bits = len(self.side) // forest.n, self.low.bit_length()
            side = np.stack([self.side.reshape(trees, -1).take(order, axis=1) for order in forest.order]).ravel()
            packed = (((forest.rank << bits) + forest.order)[:, None] + np.arange(0, len(self.side), forest.n)[:, None]).ravel()
        else:
            side, packed = self.side[self.numbers].ravel(), self.packed.ravel()
        self.packed = np.hstack([packed.take(np.flatnonzero(side == s)).reshape(forest.sorted, -1) for s in (1, 2)])

    def _root_cuts(self, total: np.ndarray):
        """Per sorted column and tree the best score of a split at the root, and how to find the values around it."""
        forest, trees = self.forest, len(total)
        pair, total = self.pair.reshape(trees, -1), total[:, None]
        best, place = np.zeros((2, forest.sorted, trees))
        for f, changes in enumerate(forest.changes):
            run = pair.take(forest.order[f], axis=1).cumsum(axis=1).take(changes, axis=1)
            spread = run.imag * (total - run.imag)
            spread[spread == 0] = np.inf
            score = _score(run.real, spread)
            found = score.argmax(axis=1)
            best[f], place[f] = score[np.arange(trees), found], changes[found]

        def around(column, nodes):
            f = column[nodes]
            rows = forest.order[f]
            x, drawn = np.take_along_axis(forest.Z[f], rows, axis=1), self.weight.reshape(trees, -1)[nodes[:, None], rows] > 0
            left = np.arange(forest.n) <= place[f, nodes][:, None]
            return np.where(drawn & left, x, -np.inf).max(axis=1), np.where(drawn & ~left, x, np.inf).min(axis=1)

        return best, around

    def _cuts(self, starts: np.ndarray, inside: np.ndarray, total: np.ndarray):
        """As ``_root_cuts``, for the nodes of a deeper level."""
        forest, packed = self.forest, self.packed
        numbers = self.numbers = packed & self.low
        run = np.cumsum(self.pair[numbers], axis=1)
        upto, last = np.cumsum(total), np.r_[starts[1:], len(inside)] - 1
        spread = upto[inside] - run.imag
        spread[:, last] = 1.0
        spread *= run.imag - (upto - total)[inside]
        score = _score(run.real, spread)
        score[:, :-1] *= (packed[:, 1:] ^ packed[:, :-1]) > self.low
        score[:, last] = 0.0
        best = np.maximum.reduceat(score, starts, axis=1)

        def around(column, nodes):
            f = np.minimum(column, forest.sorted - 1)
            places = np.flatnonzero(score[f[inside], np.arange(len(inside))] >= best[f, np.arange(len(f))][inside])
            place, f = places[np.searchsorted(places, starts[nodes])], f[nodes]
            return tuple(forest.Z[f, numbers[f, p] % forest.n] for p in (place, place + 1))

        return best.copy(), around


# As in ``forest``: Python workers receive these functions by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
