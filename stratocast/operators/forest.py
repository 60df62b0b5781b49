"""Per-location random-forest forecasts, fitted in parallel across locations.

Each location gets its own fresh forest: bootstrap samples, squared-error
splits over all features, trees grown until a leaf is pure or holds one
distinct row, and the forecast is the mean of the trees' leaf values. Spark
spreads the locations over tasks with ``groupBy(location).applyInPandas``; a
group is one location's daily rows, bounded by the length of its history.

Only one row is predicted per location, so a tree never needs to be grown in
full: at every node only the branch the forecast row falls into is expanded.
Rows are sorted once per feature; each node keeps those orders restricted to
its own rows, so a split search is a few cumulative sums over them. ``growth``
does this for many trees at once. Only histories too long for its exact sums
are learned from tree by tree, by the functions here.
Rows are sorted by date and the random generator is seeded per location, so
the result does not depend on row order or partitioning.
"""

from __future__ import annotations

import datetime as dt
import sys
from bisect import bisect_right
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratocast.operators.features import gates_by_day, with_features
from stratocast.operators.growth import Forest, whole_steps
from stratocast.schemas import BASE_FEATURE_COLUMNS, MIN_HISTORY_DAYS, MIN_TRAINING_ROWS

N_TREES = 300
SEED = 42

#: Lengths of history that ``history_length_test`` compares, in days before the first tested one.
HISTORIES = {"all": None, "365": 365, "90": 90, "30": 30}

FORECAST_SCHEMA = "location string, predicted_temp_c double"
# Relative difference below which two split scores count as tied.
_TIE = 1e-12


def _node_rows(order: np.ndarray, keep: np.ndarray) -> np.ndarray:
    """Restrict per-feature sorted row indices (features x rows) to the rows in ``keep``, preserving each order."""
    mask = keep[order]
    return order[mask].reshape(order.shape[0], -1)


def _best_split(XT, B, y, weights, rows, tie_key) -> tuple[int, float, float] | None:
    """The split of a node that lowers its squared error most: (feature, threshold, fall in squared error).

    ``XT`` holds the numeric features as (features x rows) and ``rows`` each feature's rows of the node in sorted order. Every
    split between two distinct consecutive values is scored with the weighted squared-error proxy ``SL^2/WL + SR^2/WR``, and
    the threshold is the midpoint of the two values. ``B`` holds 0/1 features, whose one possible split (at 0.5) is scored
    with two matrix-vector products. Ties between features, within rounding noise, are broken by ``tie_key``, as a random
    visiting order would. None for a node that is pure or can't be split.
    """
    n_num = XT.shape[0]
    node = rows[0]
    y_node = y[node]
    if node.size < 2 or y_node.min() == y_node.max():
        return None
    w_node = weights[node]
    wy_node = w_node * y_node
    w_total = w_node.sum()
    s_total = wy_node.sum()
    candidates = []
    if n_num:
        x_sorted = XT[np.arange(n_num)[:, None], rows]
        w_sorted = weights[rows]
        w_left = np.cumsum(w_sorted, axis=1)[:, :-1]
        s_left = np.cumsum(w_sorted * y[rows], axis=1)[:, :-1]
        w_right = w_total - w_left
        s_right = s_total - s_left
        proxy = s_left * s_left / w_left + s_right * s_right / w_right
        proxy[x_sorted[:, 1:] == x_sorted[:, :-1]] = -np.inf
        best_j = proxy.argmax(axis=1)
        candidates.append(proxy[np.arange(n_num), best_j])
    if B.shape[1]:
        b_node = B[node]
        w_one = w_node @ b_node
        s_one = wy_node @ b_node
        w_zero = w_total - w_one
        with np.errstate(divide="ignore", invalid="ignore"):
            candidates.append(
                np.where((w_one > 0) & (w_zero > 0), (s_total - s_one) ** 2 / w_zero + s_one * s_one / w_one, -np.inf)
            )
    scores = np.concatenate(candidates)
    best = scores.max()
    if not np.isfinite(best):
        return None
    tied = np.flatnonzero(scores >= best - _TIE * abs(best))
    f = int(tied[tie_key % tied.size])
    threshold = 0.5
    if f < n_num:
        lo, hi = x_sorted[f, best_j[f]], x_sorted[f, best_j[f] + 1]
        threshold = (lo + hi) / 2.0
        if threshold == hi:
            threshold = lo
    return f, threshold, float(scores[f] - s_total * s_total / w_total)


def _at_root(XT, weights, order) -> np.ndarray:
    alive = weights > 0
    return _node_rows(order, alive) if XT.shape[0] else np.flatnonzero(alive)[None, :]


def _path_value(XT, B, y, q, qb, weights, order, tie_keys) -> float:
    """Grow one tree along the query's path only and return the leaf value it reaches.

    ``order`` holds each feature's rows in sorted order, restricted at each node to the node's rows.
    """
    n_num = XT.shape[0]
    rows, depth = _at_root(XT, weights, order), 0
    while split := _best_split(XT, B, y, weights, rows, tie_keys[depth]):
        f, threshold, _ = split
        if f < n_num:
            keep = (XT[f] <= threshold) == (q[f] <= threshold)
        else:
            keep = B[:, f - n_num] == qb[f - n_num]
        rows, depth = _node_rows(rows, keep), depth + 1
    node = rows[0]
    y_node = y[node]
    if y_node.min() == y_node.max():
        return float(y_node[0])
    return float((weights[node] * y_node).sum() / weights[node].sum())


def _split_level(Z, y, weights, order, node, tie_key) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Split all nodes of a tree's level together: each row's node, and per node if it splits, on what, with what fall, and where.

    ``Z`` holds all features as (features x rows), ``order`` each one's rows in sorted order, one node after the other. Sums
    run on through all nodes. Splits and ties are decided as in ``_best_split``.
    """
    starts = np.flatnonzero(np.r_[True, np.diff(node[order[0]]) != 0])
    here, last = np.arange(order.shape[1]), np.r_[starts[1:], order.shape[1]] - 1
    inside = np.repeat(np.arange(len(starts)), last - starts + 1)
    x, w = np.take_along_axis(Z, order, axis=1), weights[order]
    w_run, s_run = np.cumsum(w, axis=1), np.cumsum(w * y[order], axis=1)
    w_before, s_before = (run[:, starts] - first[:, starts] for run, first in ((w_run, w), (s_run, w * y[order])))
    w_total, s_total = w_run[:, last] - w_before, s_run[:, last] - s_before
    w_left, s_left = w_run - w_before[:, inside], s_run - s_before[:, inside]
    w_right, s_right = w_total[:, inside] - w_left, s_total[:, inside] - s_left
    w_right[:, last] = 1.0
    proxy = s_left * s_left / w_left + s_right * s_right / w_right
    proxy[:, :-1][x[:, 1:] == x[:, :-1]] = -np.inf
    proxy[:, last] = -np.inf
    scores = np.maximum.reduceat(proxy, starts, axis=1)
    best = scores.max(axis=0)
    y_node = y[order[0]]
    split = np.isfinite(best) & (np.minimum.reduceat(y_node, starts) < np.maximum.reduceat(y_node, starts))
    tied = scores >= best - _TIE * np.where(split, np.abs(best), 0.0)
    f = (np.cumsum(tied, axis=0) > tie_key % tied.sum(axis=0)).argmax(axis=0)
    falls = np.maximum(best - s_total[0] ** 2 / w_total[0], 0.0)
    at = np.minimum.reduceat(np.where(proxy[f[inside], here] == scores[f, np.arange(len(starts))][inside], here, order.shape[1]), starts)
    at = np.minimum(at, order.shape[1] - 1)
    low, high = x[f, at], x[f, np.minimum(at + 1, order.shape[1] - 1)]
    threshold = np.where((low + high) / 2.0 == high, low, (low + high) / 2.0)
    return inside, split, f, falls, threshold


def _next_level(Z, order, node, inside, f, threshold, kept) -> np.ndarray:
    """Send rows on to the children of their nodes, numbered in ``node``; the new ``order`` has only the ``kept`` children."""
    rows = order[0]
    node[rows] = 2 * inside + (Z[f[inside], rows] > threshold[inside])
    going_on = np.zeros(len(node), bool)
    going_on[rows] = kept[node[rows]]
    order = _node_rows(order, going_on)
    return np.take_along_axis(order, np.argsort(node[order], axis=1, kind="stable"), axis=1)


def _split_falls(Z, y, weights, order, tie_keys) -> np.ndarray:
    """Grow one whole tree and return the fall in squared error at all splits on each feature."""
    total, node = np.zeros(len(Z)), np.zeros(len(y), int)
    order, depth = _node_rows(order, weights > 0), 0
    while order.size:
        inside, split, f, falls, threshold = _split_level(Z, y, weights, order, node, tie_keys[depth])
        total += np.bincount(f[split], falls[split], len(Z))
        order, depth = _next_level(Z, order, node, inside, f, threshold, np.repeat(split, 2)), depth + 1
    return total


def _leaf_values(Z, y, weights, order, tie_keys, Q) -> np.ndarray:
    """The values one tree gives the columns of ``Q``. Only branches that one of them falls into are grown."""
    values, node = np.zeros(Q.shape[1]), np.zeros(len(y), int)
    asked, at = np.arange(Q.shape[1]), np.zeros(Q.shape[1], int)
    order, depth = _node_rows(order, weights > 0), 0
    while asked.size:
        inside, split, f, _, threshold = _split_level(Z, y, weights, order, node, tie_keys[depth])
        w = weights[order[0]]
        means = np.bincount(inside, w * y[order[0]]) / np.bincount(inside, w)
        ends = ~split[at]
        values[asked[ends]] = means[at[ends]]
        asked, at = asked[~ends], at[~ends]
        child = 2 * at + (Q[f[at], asked] > threshold[at])
        kept = np.bincount(child, minlength=2 * len(split)) > 0
        order, depth = _next_level(Z, order, node, inside, f, threshold, kept), depth + 1
        at = np.searchsorted(np.flatnonzero(kept), child)
    return values


def forest_predictions(X: np.ndarray, y: np.ndarray, Q: np.ndarray, n_trees: int = N_TREES, seed: int = SEED) -> np.ndarray:
    """What the forest of ``forest_predict``, fitted once, forecasts for each row of ``Q``."""
    X, y, Q = (np.asarray(a, dtype=np.float64) for a in (X, y, Q))
    _, B, _, _, W, _, tie_keys, columns = _prepare(X, y, X[0], n_trees, seed)
    if y.min() == y.max():
        return np.full(len(Q), y[0])
    if not columns.size:
        return np.full(len(Q), (W @ y / W.sum(axis=1)).mean())
    Z, asked = np.ascontiguousarray(X[:, columns].T), Q[:, columns].T
    if (steps := whole_steps(y)) is not None:
        total = Forest(Z, B.shape[1], y, steps).predictions(W, tie_keys, asked).sum(axis=0)
    else:
        order = np.argsort(Z, axis=1, kind="stable")
        total = sum(_leaf_values(Z, y, W[t], order, tie_keys[t], asked) for t in range(n_trees))
    return np.clip(total / n_trees, y.min(), y.max())


def feature_importances(X: np.ndarray, y: np.ndarray, q: np.ndarray, n_trees: int = N_TREES, seed: int = SEED) -> np.ndarray:
    """Each column's share of the fall in squared error, averaged over the trees that split; all 0 if none does.

    The trees are those that ``tree_predictions`` grows for the query row ``q``.
    """
    X, y, q = (np.asarray(a, dtype=np.float64) for a in (X, y, q))
    shares = np.zeros(X.shape[1])
    if y.min() == y.max():
        return shares
    _, B, _, _, W, _, tie_keys, columns = _prepare(X, y, q, n_trees, seed)
    if not columns.size:
        return shares
    Z = np.ascontiguousarray(X[:, columns].T)
    if (steps := whole_steps(y)) is not None:
        falls = Forest(Z, B.shape[1], y, steps).falls(W, tie_keys)
    else:
        order = np.argsort(Z, axis=1, kind="stable")
        falls = np.array([_split_falls(Z, y, W[t], order, tie_keys[t]) for t in range(n_trees)])
    totals = falls.sum(axis=1)
    if (totals > 0).any():
        shares[columns] = (falls[totals > 0] / totals[totals > 0, None]).mean(axis=0)
    return shares


def forest_predict(X: np.ndarray, y: np.ndarray, q: np.ndarray, n_trees: int = N_TREES, seed: int = SEED, trees: np.ndarray | None = None) -> float:
    """Mean leaf value over ``n_trees`` bootstrap trees for the single query row ``q``.

    Columns that are constant over the training rows can never split and are
    set aside; columns holding only 0 and 1 take the indicator path. The
    result lies within ``[min(y), max(y)]`` and equals ``c`` when every target
    equals ``c``. Pass ``trees`` when their predictions are known already.
    """
    y = np.asarray(y, dtype=np.float64)
    preds = tree_predictions(X, y, q, n_trees, seed) if trees is None else trees
    if preds.min() == preds.max():
        return float(preds[0])
    return float(np.clip(preds.mean(), y.min(), y.max()))


def tree_predictions(X: np.ndarray, y: np.ndarray, q: np.ndarray, n_trees: int = N_TREES, seed: int = SEED) -> np.ndarray:
    """The leaf value of each of the forest's trees for the query row ``q``."""
    X, y, q = (np.asarray(a, dtype=np.float64) for a in (X, y, q))
    if y.min() == y.max():
        return np.full(n_trees, y[0])
    XT, B, qn, qb, W, order, tie_keys, columns = _prepare(X, y, q, n_trees, seed)
    if not columns.size:
        return W @ y / W.sum(axis=1)
    if (steps := whole_steps(y)) is not None:
        return Forest(np.ascontiguousarray(X[:, columns].T), B.shape[1], y, steps).predictions(W, tie_keys, q[columns, None])[:, 0]
    return np.array([_path_value(XT, B, y, qn, qb, W[t], order, tie_keys[t]) for t in range(n_trees)])


def _prepare(X, y, q, n_trees, seed):
    """Split columns into numeric and 0/1 ones, draw bootstrap weights and tie-breaking keys.

    Numeric features are laid out feature-major with each feature's rows in
    sorted order, so a node's restriction and cumulative sums run along
    contiguous memory.
    """
    n = X.shape[0]
    varying = X.min(axis=0) < X.max(axis=0)
    binary = varying & np.all((X == 0.0) | (X == 1.0), axis=0) & ((q == 0.0) | (q == 1.0))
    numeric = varying & ~binary
    XT = np.ascontiguousarray(X[:, numeric].T)
    B = np.ascontiguousarray(X[:, binary])
    rng = np.random.default_rng(seed)
    W = np.stack([np.bincount(rng.integers(0, n, size=n), minlength=n) for _ in range(n_trees)]).astype(np.float64)
    tie_keys = rng.integers(0, 2**31 - 1, size=(n_trees, n + 1))
    order = np.ascontiguousarray(np.argsort(XT, axis=1, kind="stable"))
    columns = np.r_[np.flatnonzero(numeric), np.flatnonzero(binary)]
    return XT, B, q[numeric], q[binary], W, order, tie_keys, columns


def _model_inputs(pdf: pd.DataFrame) -> np.ndarray:
    """Base features and an indicator column per condition in sorted order; a row with no condition gets zeros."""
    base = pdf[BASE_FEATURE_COLUMNS].to_numpy(dtype=np.float64, na_value=np.nan)
    vocab = sorted(set(pdf["conditions"].dropna()))
    cond = pdf["conditions"].to_numpy(dtype=object)
    indicators = np.array([[1.0 if c == v else 0.0 for v in vocab] for c in cond]).reshape(len(pdf), len(vocab))
    return np.hstack([base, indicators])


def location_design(pdf: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray] | None:
    """Training matrix, targets and the latest row for one location, or None if a gate fails.

    Indicator columns come from the location's own conditions, latest row included.
    """
    pdf = pdf.sort_values("date", kind="stable").reset_index(drop=True)
    if len(pdf) < MIN_HISTORY_DAYS:
        return None
    X = _model_inputs(pdf)
    base = X[:, : len(BASE_FEATURE_COLUMNS)]
    target = pdf["target"].to_numpy(dtype=np.float64, na_value=np.nan)
    train = ~np.isnan(base).any(axis=1) & ~np.isnan(target)
    if train.sum() < MIN_TRAINING_ROWS:
        return None
    latest = X[-1]
    if np.isnan(latest[: len(BASE_FEATURE_COLUMNS)]).any():
        return None
    return X[train], target[train], latest


def _forecast_group(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
    design = location_design(pdf)
    if design is None:
        return pd.DataFrame({"location": pd.Series([], dtype=object), "predicted_temp_c": pd.Series([], dtype="float64")})
    X, y, q = design
    return pd.DataFrame({"location": [key[0]], "predicted_temp_c": [forest_predict(X, y, q)]})


def _designs_by_history(pdf: pd.DataFrame, days: list[dt.date]) -> Iterator[tuple[list[dt.date], tuple[np.ndarray, np.ndarray, np.ndarray]]]:
    """``location_design`` as of the days that pass the gates: from the rows up to a day, the last of them without a target.

    ``days`` ascend. Days without a new reading in between have the same history, and so the same forest: they come together.
    """
    pdf = pdf.sort_values("date", kind="stable").reset_index(drop=True)
    dates = list(pdf["date"])
    for rows, alike in groupby(days, lambda day: bisect_right(dates, day)):
        known = pdf.iloc[:rows].copy()
        known.loc[rows - 1 :, "target"] = np.nan
        if (design := location_design(known)) is not None:
            yield list(alike), design


def _spread_group(key: tuple, pdf: pd.DataFrame, days: list[dt.date]) -> pd.DataFrame:
    rows = []
    for alike, (X, y, q) in _designs_by_history(pdf, days):
        trees = tree_predictions(X, y, q)
        spread = trees.std() if trees.min() < trees.max() else 0.0
        found = forest_predict(X, y, q, trees=trees), trees.min(), trees.max(), spread
        rows += [(key[0], day, *found) for day in alike]
    return pd.DataFrame(rows, columns=["location", "predicted_on", "predicted_temp_c", "lowest_c", "highest_c", "stddev_c"])


def _days_group(key: tuple, pdf: pd.DataFrame, made: pd.DataFrame, days: list[dt.date]) -> pd.DataFrame:
    made = set(made["predicted_on"])
    due = [day for day in days if day not in made] if len(pdf) else []
    rows = []
    for alike, design in _designs_by_history(pdf, due):
        forecast = forest_predict(*design)
        rows += [(key[0], day, forecast) for day in alike]
    return pd.DataFrame(rows, columns=["location", "predicted_on", "predicted_temp_c"])


def _importance_group(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
    names, shares = [], []
    if (design := location_design(pdf)) is not None:
        names = BASE_FEATURE_COLUMNS + [f"cond_{condition}" for condition in sorted(set(pdf["conditions"].dropna()))]
        shares = feature_importances(*design)
    return pd.DataFrame({"location": [key[0]] * len(names), "feature": names, "importance": np.asarray(shares, dtype=np.float64)})


def _history_group(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("date", kind="stable").reset_index(drop=True)
    X, y, age = _model_inputs(pdf), pdf["target"].to_numpy(np.float64), pdf["days_before"].to_numpy()
    tested = age <= 0
    persistence = np.abs(pdf["temperature_c"].to_numpy(np.float64) - y)[tested].mean() if tested.any() else None
    rows, errors = [], {}
    for history, days in HISTORIES.items():
        learned = ~tested & (age <= (days or np.inf))
        size = int(learned.sum())
        if tested.any() and size >= MIN_TRAINING_ROWS:
            # Histories are nested, so those of one size hold the same rows.
            if size not in errors:
                errors[size] = np.abs(forest_predictions(X[learned], y[learned], X[tested]) - y[tested]).mean()
            rows.append((key[0], history, size, int(tested.sum()), errors[size], persistence))
    return pd.DataFrame(rows, columns=["location", "history", "training", "tested", "mae_c", "persistence_mae_c"])


# Python workers receive this module's functions by value, so executors need
# only NumPy and pandas, not an installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FOREST_INPUT_COLUMNS = ["location", "date", *BASE_FEATURE_COLUMNS, "target", "conditions"]


def forest_forecasts(features: DataFrame) -> DataFrame:
    """``(location, predicted_temp_c)`` for every location of ``features`` that passes the gates.

    ``features`` holds whole locations (all their daily rows with features and
    ``target``, plus ``conditions`` when logged; without it the forest has no
    indicator columns). Rows cross to Python through Arrow only
    here; grouping reuses the location partitioning of the feature windows.
    """
    if "conditions" not in features.columns:
        features = features.withColumn("conditions", F.lit(None).cast("string"))
    return features.select(*FOREST_INPUT_COLUMNS).groupBy("location").applyInPandas(_forecast_group, FORECAST_SCHEMA)


def forest_feature_importance(features: DataFrame) -> DataFrame:
    """``(location, feature, importance)``: what drives the forest that ``forest_forecasts`` fits for each location.

    A feature's importance is its share of the fall in squared error, averaged over the trees. Here every tree is grown whole,
    which takes some ten times as long as a forecast.
    """
    rows = features.select(*FOREST_INPUT_COLUMNS)
    return rows.groupBy("location").applyInPandas(_importance_group, "location string, feature string, importance double")


def persistence_forecasts(features: DataFrame) -> DataFrame:
    """``(location, predicted_temp_c)``: the latest daily temperature, as a stand-in model.

    ``features`` must carry the gate columns of ``with_gates``.
    """
    return features.where(F.col("is_latest")).select("location", F.col("temperature_c").alias("predicted_temp_c"))


def _days(start: dt.date, end: dt.date) -> list[dt.date]:
    return [start + dt.timedelta(days=n) for n in range((end - start).days + 1)]


def forecast_spread(features: DataFrame, start, end) -> DataFrame:
    """How far the trees of each location's forest disagree, for every day from ``start`` to ``end``.

    Each day's forest is the one ``forest_forecasts`` fits as of that day. Features only look back, so they
    are computed once, and one group fits all days of a location; a day's history is the rows up to it, the last of them without a target. Days and
    locations that fail a gate have no row; ``features.forecast_skips`` names the gate.
    """
    if "conditions" not in features.columns:
        features = features.withColumn("conditions", F.lit(None).cast("string"))
    if "_readings_present" in features.columns:
        features = features.where("_readings_present")
    days = _days(start, end)
    schema = "location string, predicted_on date, predicted_temp_c double, lowest_c double, highest_c double, stddev_c double"
    groups = features.where(F.col("date") <= F.lit(end)).select(*FOREST_INPUT_COLUMNS).groupBy("location")
    spread = groups.applyInPandas(lambda key, pdf: _spread_group(key, pdf, days), schema)
    return spread.select(
        "location", "predicted_on", F.date_add("predicted_on", 1).alias("target_date"), "predicted_temp_c", "lowest_c", "highest_c", "stddev_c"
    )


def forest_forecasts_by_day(daily: DataFrame, start: dt.date, end: dt.date, made: DataFrame) -> DataFrame:
    """What ``forest_forecasts`` gives as of each day from ``start`` to ``end``, as ``(location, predicted_on, predicted_temp_c)``.

    Nothing is fitted for the pairs of location and ``predicted_on`` in ``made``. ``daily`` is the daily series.
    """
    features, days = with_features(daily), _days(start, end)
    rows = features.where(F.col("_readings_present")).select(*FOREST_INPUT_COLUMNS).groupBy("location")
    schema = "location string, predicted_on date, predicted_temp_c double"
    groups = rows.cogroup(made.select("location", "predicted_on").groupBy("location"))
    return groups.applyInPandas(lambda key, pdf, known: _days_group(key, pdf, known, days), schema)


def persistence_forecasts_by_day(daily: DataFrame, start: dt.date, end: dt.date, made: DataFrame) -> DataFrame:
    """As ``forest_forecasts_by_day``, for ``persistence_forecasts``."""
    eligible = gates_by_day(daily, start, end).where("status = 'eligible'")
    days = eligible.select("location", F.explode(F.sequence("_from", "_to")).alias("predicted_on"), F.col("temperature_c").alias("predicted_temp_c"))
    return days.join(made, ["location", "predicted_on"], "left_anti")


#: Forecasters that can do all days of a replay in one job.
BY_DAY = {forest_forecasts: forest_forecasts_by_day, persistence_forecasts: persistence_forecasts_by_day}


def history_length_test(features: DataFrame, start, end) -> DataFrame:
    """Whether forests that learn from a longer history forecast the days from ``start`` to ``end`` better.

    Per location and length of history: the rows learned from and tested, and the mean absolute errors of the forest and of
    repeating the day's own temperature. Only readings before ``start`` are learned from, targets included, and none after
    ``end`` count. A location needs ``MIN_TRAINING_ROWS`` rows to learn from and one to test.
    """
    if "conditions" not in features.columns:
        features = features.withColumn("conditions", F.lit(None).cast("string"))
    first, last = (F.lit(d).cast("date") for d in (start, end))
    rows = features.withColumn("_next", F.lead("date").over(Window.partitionBy("location").orderBy("date")))
    learned, tested = F.col("_next") < first, (F.col("date") >= first) & (F.col("_next") <= last)
    usable = rows.where(learned | tested).dropna(subset=[*BASE_FEATURE_COLUMNS, "target"])
    schema = "location string, history string, training bigint, tested bigint, mae_c double, persistence_mae_c double"
    asked = usable.select(*FOREST_INPUT_COLUMNS, F.datediff(first, "date").alias("days_before"))
    return asked.groupBy("location").applyInPandas(_history_group, schema)
