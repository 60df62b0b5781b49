"""A small gradient-boosted tree classifier for features of text spans."""

from __future__ import annotations

import numpy as np


class BoostedTrees:
    """Logistic boosting of complete trees of fixed depth over a few dozen numeric features.

    Small enough to be sent to every task and applied to a batch of spans at once.
    """

    def __init__(self, trees: int = 60, depth: int = 3, rate: float = 0.3, cuts: int = 16):
        self.n_trees, self.depth, self.rate, self.n_cuts = trees, depth, rate, cuts
        self.base, self.trees = 0.0, []

    def fit(self, x: np.ndarray, y: np.ndarray) -> BoostedTrees:
        """Fit to rows ``x`` with labels ``y`` (0 or 1), splitting features at their quantiles."""
        cuts = [np.unique(np.quantile(column, np.linspace(0, 1, self.n_cuts + 1)[:-1])) for column in x.T]
        tests = [(f, c) for f, values in enumerate(cuts) for c in values]
        above = np.stack([x[:, f] > c for f, c in tests], axis=1).astype(float)
        share = np.clip(y.mean(), 1e-3, 1 - 1e-3)
        self.base = float(np.log(share / (1 - share)))
        score = np.full(len(y), self.base)
        for _ in range(self.n_trees):
            p = 1 / (1 + np.exp(-score))
            gradient, weight = y - p, p * (1 - p)
            node, splits = np.zeros(len(y), int), []
            for level in range(self.depth):
                for leaf in range(1 << level):
                    here = node == leaf
                    g, h, side = gradient[here], weight[here], above[here]
                    right_g, right_h = g @ side, h @ side
                    gain = right_g**2 / (right_h + 1) + (g.sum() - right_g) ** 2 / (h.sum() - right_h + 1)
                    splits.append(int(gain.argmax()))
                chosen = np.array(splits[-(1 << level) :])
                node = node * 2 + above[np.arange(len(y)), chosen[node]].astype(int)
            size = 1 << self.depth
            values = np.bincount(node, gradient, size) / (np.bincount(node, weight, size) + 1) * self.rate
            self.trees.append((np.array([tests[s][0] for s in splits]), np.array([tests[s][1] for s in splits]), values))
            score += values[node]
        return self

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row."""
        score = np.full(len(x), self.base)
        rows = np.arange(len(x))
        for features, cuts, values in self.trees:
            node = np.zeros(len(x), int)
            for level in range(self.depth):
                split = (1 << level) - 1 + node
                node = node * 2 + (x[rows, features[split]] > cuts[split])
            score += values[node]
        return 1 / (1 + np.exp(-score))
