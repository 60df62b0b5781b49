import datetime as dt

import numpy as np
import pytest

from stratocast.operators import features
from stratocast.operators.forest import forest_forecasts, forest_predict, location_design
from stratocast.operators.series import first_reading_per_day
from stratocast.plans.cycles import spread_locations
from tests.rows import D0, observations, series_rows


def _brute_force_tree(X, y, w, q, tie_keys):
    """Plain recursive regression tree on weighted rows, following the query only.

    Per feature the first best threshold wins; ties between features are
    broken with the same keys the forest uses.
    """
    rows = np.flatnonzero(w > 0)
    depth = 0
    while True:
        ys = y[rows]
        if rows.size < 2 or ys.min() == ys.max():
            break
        per_feature = []
        for f in range(X.shape[1]):
            best = (-np.inf, None)
            values = np.unique(X[rows, f])
            for lo, hi in zip(values[:-1], values[1:]):
                thr = (lo + hi) / 2
                left = rows[X[rows, f] <= thr]
                right = rows[X[rows, f] > thr]
                score = sum((w[s] * y[s]).sum() ** 2 / w[s].sum() for s in (left, right))
                if score > best[0] + 1e-9 * abs(score):
                    best = (score, thr)
            per_feature.append(best)
        scores = np.array([b[0] for b in per_feature])
        top = scores.max()
        if not np.isfinite(top):
            break
        tied = np.flatnonzero(scores >= top - 1e-9 * abs(top))
        f = tied[tie_keys[depth] % tied.size]
        depth += 1
        thr = per_feature[f][1]
        rows = rows[(X[rows, f] <= thr) == (q[f] <= thr)]
    ys = y[rows]
    return ys[0] if ys.min() == ys.max() else (w[rows] * ys).sum() / w[rows].sum()


@pytest.mark.parametrize("seed", range(8))
def test_single_tree_matches_brute_force(seed):
    from stratocast.operators.forest import _path_value

    rng = np.random.default_rng(seed)
    n = 30
    X = np.round(rng.normal(size=(n, 4)), 1)
    y = rng.normal(size=n)
    q = np.round(rng.normal(size=4), 1)
    w = np.bincount(rng.integers(0, n, size=n), minlength=n).astype(float)
    XT = np.ascontiguousarray(X.T)
    order = np.argsort(XT, axis=1, kind="stable")
    keys = np.random.default_rng(99).integers(0, 1000, size=n + 1)
    got = _path_value(XT, np.empty((n, 0)), y, q, np.empty(0), w, order, keys)
    assert got == pytest.approx(_brute_force_tree(X, y, w, q, keys))


def test_laws_range_constant_and_repeatability():
    rng = np.random.default_rng(1)
    X = rng.normal(size=(40, 6))
    y = X[:, 0] * 3 + rng.normal(size=40)
    q = rng.normal(size=6)
    p = forest_predict(X, y, q)
    assert y.min() <= p <= y.max()
    assert forest_predict(X, y, q) == p
    assert forest_predict(X, np.full(40, 0.1), q) == 0.1
    near = forest_predict(X, y, X[np.argmax(y)])
    assert near > np.median(y)


def test_indicator_columns_split_like_numeric_ones():
    rng = np.random.default_rng(5)
    base = rng.normal(size=(30, 3))
    ind = (rng.random((30, 2)) > 0.5).astype(float)
    y = base[:, 0] + 4 * ind[:, 0]
    X = np.hstack([base, ind])
    q = np.r_[rng.normal(size=3), 1.0, 0.0]
    p = forest_predict(X, y, q)
    shifted = np.hstack([base, ind * 2.0])
    assert p == pytest.approx(forest_predict(shifted, y, np.r_[q[:3], 2.0, 0.0]))


def test_design_follows_gates_and_vocabulary():
    import pandas as pd

    n = 13
    pdf = pd.DataFrame(
        {
            "location": ["A, x"] * n,
            "date": [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(n)],
            **{c: np.arange(n, dtype=float) for c in features.BASE_FEATURE_COLUMNS},
            "target": np.r_[np.arange(1, n, dtype=float), np.nan],
            "conditions": ["Fog", None, "Clear sky"] + ["Fog"] * (n - 3),
        }
    )
    X, y, q = location_design(pdf.sample(frac=1, random_state=0))
    assert X.shape == (12, 19) and y.shape == (12,)
    assert list(X[1, -2:]) == [0.0, 0.0] and list(X[0, -2:]) == [0.0, 1.0]
    assert location_design(pdf.iloc[:9]) is None


def test_spark_forecasts_do_not_depend_on_partitioning(spark):
    rows = []
    for k, name in enumerate(["A, x", "B, y", "C, z"]):
        rows += series_rows([float((i * (k + 3)) % 13) for i in range(25)], location=name)
    rows += series_rows([1.0] * 8, location="Short, w")
    daily = first_reading_per_day(observations(spark, rows))

    def run(partitions):
        gated = features.with_gates(features.with_features(daily.repartition(partitions, "location")))
        return sorted((r.location, r.predicted_temp_c) for r in forest_forecasts(gated).collect())

    one, many = run(1), run(7)
    assert [x[0] for x in one] == ["A, x", "B, y", "C, z"]
    assert one == many
    gated = features.with_gates(features.with_features(spread_locations(daily)))
    plan = forest_forecasts(gated)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") <= 2


def test_tasks_do_not_grow_with_the_number_of_places(spark, monkeypatch):
    from stratocast.plans import cycles

    log = observations(spark, [row for i in range(60) for row in series_rows([5.0], location=f"Place {i}, X")])
    usual = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert spread_locations(log, log=log).rdd.getNumPartitions() == usual
    monkeypatch.setattr(cycles, "LOCATIONS_PER_TASK", 1)
    assert spread_locations(log, log=log).rdd.getNumPartitions() == 60 > usual


def test_close_to_spark_ml_forest_on_one_location(spark):
    from pyspark.ml.linalg import Vectors
    from pyspark.ml.regression import RandomForestRegressor

    rng = np.random.default_rng(11)
    n = 60
    X = rng.normal(size=(n, 5))
    y = 2.0 * X[:, 0] - X[:, 1] + 0.3 * rng.normal(size=n)
    queries = rng.normal(size=(4, 5))
    train = spark.createDataFrame([(Vectors.dense(row), float(t)) for row, t in zip(X, y)], ["features", "label"])
    model = RandomForestRegressor(
        numTrees=300, maxDepth=30, maxBins=n, featureSubsetStrategy="all", minInstancesPerNode=1, subsamplingRate=1.0, seed=42
    ).fit(train)
    spread = y.max() - y.min()
    for q in queries:
        ours = forest_predict(X, y, q)
        theirs = model.predict(Vectors.dense(q))
        assert abs(ours - theirs) < 0.1 * spread


def test_spread_surrounds_each_days_forecast(spark):
    from stratocast.operators.forest import forecast_spread

    temps = [float((i * 7) % 11) for i in range(24)]
    log = observations(spark, series_rows(temps) + series_rows([5.0] * 24, location="Flat, South"))
    days = [D0 + dt.timedelta(days=i) for i in (20, 21)]
    spread = {(r.location, r.predicted_on): r for r in forecast_spread(features.with_features(log), days[0], days[1]).collect()}
    assert len(spread) == 4
    for day in days:
        known = features.with_features(log.where(log.date <= day))
        for r in forest_forecasts(known).collect():
            s = spread[r.location, day]
            assert s.predicted_temp_c == r.predicted_temp_c and s.lowest_c <= s.predicted_temp_c <= s.highest_c
            assert 0 <= s.stddev_c <= (s.highest_c - s.lowest_c) / 2 + 1e-9
            assert s.location != "Flat, South" or s.stddev_c == 0


def test_importances_add_up_and_follow_what_drives_the_target():
    from stratocast.operators.forest import feature_importances

    draw = np.random.default_rng(4)
    X = np.c_[draw.normal(size=(120, 3)), draw.integers(0, 2, 120), np.ones(120)]
    y = 5 * X[:, 1] + 2 * X[:, 3] + 0.1 * draw.normal(size=120)
    got = feature_importances(X, y, X[0], n_trees=40)
    assert got.sum() == pytest.approx(1) and got.argmax() == 1 and got[3] > max(got[0], got[2]) and got[4] == 0 and (got >= 0).all()
    assert not feature_importances(X, np.full(120, 3.0), X[0], n_trees=5).any()


def test_importance_of_a_tree_equals_splitting_node_by_node():
    """Leaves are pure here, so the splits also take away all of the bootstrap rows' squared error."""
    from stratocast.operators import forest

    draw = np.random.default_rng(9)
    X, y = np.c_[draw.normal(size=(60, 2)), draw.integers(0, 2, 60)], draw.normal(size=60)
    XT, B, _, _, W, order, keys, columns = forest._prepare(X, y, X[0], 5, 1)
    Z = X[:, columns].T
    for t in range(5):
        want, nodes = np.zeros(3), [(forest._at_root(XT, W[t], order), 0)]
        while nodes:
            rows, depth = nodes.pop()
            if split := forest._best_split(XT, B, y, W[t], rows, keys[t][depth]):
                want[split[0]] += split[2]
                left = Z[split[0]] <= split[1]
                nodes += [(forest._node_rows(rows, side), depth + 1) for side in (left, ~left)]
        got = forest._split_falls(Z, y, W[t], np.argsort(Z, axis=1, kind="stable"), keys[t])
        assert got == pytest.approx(want) and got.sum() == pytest.approx(W[t] @ (y - (W[t] @ y) / W[t].sum()) ** 2)


def test_one_fitted_forest_forecasts_many_rows_as_one_by_one():
    from stratocast.operators.forest import forest_predictions

    draw = np.random.default_rng(12)
    X, y = np.c_[draw.normal(size=(70, 3)), draw.integers(0, 2, 70), np.ones(70)], draw.normal(size=70)
    asked = np.r_[X[:4] + np.array([0.3, -0.2, 0.1, 0, 0]), X[5:8], X[5:6]]
    one_by_one = [forest_predict(X, y, q, n_trees=25) for q in asked]
    assert forest_predictions(X, y, asked, n_trees=25) == pytest.approx(one_by_one)
    assert (forest_predictions(X, np.full(70, 2.5), asked, n_trees=5) == 2.5).all()
    same = forest_predictions(np.ones((6, 2)), np.arange(6.0), np.zeros((2, 2)), n_trees=5)
    assert same[0] == same[1] and 0 <= same[0] <= 5


def test_history_length_test_learns_only_from_days_before_the_tested_ones(spark):
    from stratocast.operators.forest import history_length_test

    temps = [float((i * 7) % 11) for i in range(60)]
    start, end = D0 + dt.timedelta(days=50), D0 + dt.timedelta(days=56)
    rows = series_rows(temps) + series_rows([5.0] * 60, location="Flat, South") + series_rows(temps[:40], location="Ended, East")
    log = observations(spark, rows + series_rows(temps[:12], location="New, West", start=start - dt.timedelta(days=5)))
    got = {(r.location, r.history): r for r in history_length_test(features.with_features(log), start, end).collect()}
    assert {place for place, _ in got} == {"Alpha, North", "Flat, South"} and len(got) == 8
    assert [got["Alpha, North", h].training for h in ("all", "365", "90", "30")] == [42, 42, 42, 29]
    assert got["Alpha, North", "all"].mae_c == got["Alpha, North", "90"].mae_c
    known = features.with_features(log.where((log.location == "Alpha, North") & (log.date <= end))).orderBy("date").collect()
    tested = [r for r in known if r.date >= start and r.target is not None]
    assert got["Alpha, North", "30"].tested == len(tested) == 6
    assert got["Alpha, North", "30"].persistence_mae_c == pytest.approx(np.mean([abs(r.temperature_c - r.target) for r in tested]))
    assert got["Flat, South", "all"].mae_c == got["Flat, South", "all"].persistence_mae_c == 0
    changed = log.withColumn("temperature_c", features.F.when(log.date > end, 99.0).otherwise(log.temperature_c))
    assert {(r.location, r.history): r for r in history_length_test(features.with_features(changed), start, end).collect()} == got


def test_skips_and_spread_cover_every_logged_day(spark):
    temps = [float((i * 5) % 9) for i in range(20)]
    rows = series_rows(temps)
    log = observations(spark, rows[:13] + rows[16:])
    days = [D0 + dt.timedelta(days=i) for i in range(-2, 22)]
    skipped = {r.predicted_on: r.status for r in features.forecast_skips(log, days[0], days[-1]).collect()}
    for day in days[2:]:
        [gate] = features.forecast_eligibility(features.with_features(log.where(log.date <= day))).collect()
        assert skipped.get(day, "eligible") == gate.status
    assert min(skipped) == D0
    bare = features.forecast_skips(log.drop("humidity_pct"), days[-1], days[-1]).collect()
    assert [r.status for r in bare] == ["missing_columns"]


@pytest.mark.parametrize("decimals", [1, 12])
def test_trees_grown_together_equal_trees_grown_alone(decimals):
    """With one decimal many splits tie; the second 0/1 column overlaps the others, so it can't share their code."""
    from stratocast.operators import forest, growth

    draw = np.random.default_rng(21)
    kind = draw.integers(0, 4, 90)
    X = np.c_[np.round(draw.normal(size=(90, 3)), 1), np.round(draw.normal(size=90), 1) > 0, kind == 0, kind == 1, kind == 2].astype(float)
    y = np.round(3 * X[:, 0] + draw.normal(size=90), decimals)
    XT, B, _, _, W, order, keys, columns = forest._prepare(X, y, X[0], 70, 3)
    Z, Q = np.ascontiguousarray(X[:, columns].T), np.round(draw.normal(size=(7, 6)), 1)
    Q[3:] = Q[3:] > 0
    together = growth.Forest(Z, B.shape[1], y, growth.whole_steps(y))
    assert together.codes == 3 and together.sorted == 4
    alone = np.argsort(Z, axis=1, kind="stable")
    values = np.array([forest._leaf_values(Z, y, W[t], alone, keys[t], Q) for t in range(70)])
    falls = np.array([forest._split_falls(Z, y, W[t], alone, keys[t]) for t in range(70)])
    got = together.predictions(W, keys, Q)
    # Splits of one column that tie exactly are told apart by rounding noise when a tree grows alone.
    assert np.isclose(got, values).mean() > (0.97 if decimals == 1 else 0.999)
    step = 0.1 if decimals == 1 else (y.max() - y.min()) / 2**24
    assert together.falls(W, keys).sum(axis=1) * step**2 == pytest.approx(falls.sum(axis=1), rel=1e-5)


def test_targets_become_whole_steps_unless_sums_would_lose_digits():
    from stratocast.operators.growth import whole_steps

    assert whole_steps(np.array([1.5, -0.5, 2.25])).tolist() == [200, 0, 275]
    assert whole_steps(np.array([0.0, 1 / 3, 1.0])).tolist() == [0, round(2**24 / 3), 2**24]
    assert whole_steps(np.random.default_rng(0).normal(size=20_000)) is None


def test_constant_inputs_give_the_samples_means():
    y = np.arange(6.0)
    assert 0 < forest_predict(np.ones((6, 2)), y, np.ones(2)) < 5


def test_days_without_a_new_reading_share_one_forest(monkeypatch):
    import pandas as pd

    from stratocast.operators import forest

    n, first = 20, dt.date(2024, 1, 1)
    pdf = pd.DataFrame({"date": [first + dt.timedelta(days=i) for i in range(n)], "target": np.arange(n) % 7.0, "conditions": "Fog"})
    pdf = pdf.assign(**{c: (np.arange(n) * 3 % 11).astype(float) for c in features.BASE_FEATURE_COLUMNS})
    days = [first + dt.timedelta(days=i) for i in range(n - 2, n + 6)]
    alone = [forest._days_group(("A, x",), pdf, pd.DataFrame({"predicted_on": []}), [day]) for day in days]
    fitted = []
    monkeypatch.setattr(forest, "forest_predict", lambda *design: fitted.append(1) or forest_predict(*design))
    together = forest._days_group(("A, x",), pdf, pd.DataFrame({"predicted_on": []}), days)
    assert together.equals(pd.concat(alone, ignore_index=True)) and list(together["predicted_on"]) == days
    assert len(fitted) == 2


def test_days_forecast_in_one_job_equal_forecasts_made_day_by_day(spark):
    from stratocast.operators.forest import BY_DAY, persistence_forecasts

    temps = [float((i * 7) % 11) for i in range(22)]
    log = observations(spark, series_rows(temps) + series_rows(temps[:15], location="Late, West", start=D0 + dt.timedelta(days=6)))
    days = [D0 + dt.timedelta(days=i) for i in (18, 19, 20)]
    made = spark.createDataFrame([("Alpha, North", days[1])], "location string, predicted_on date")
    for forecaster in (forest_forecasts, persistence_forecasts):
        want = {
            (r.location, day, r.predicted_temp_c)
            for day in days
            for r in forecaster(features.with_gates(features.with_features(log.where(log.date <= day))).where("status = 'eligible'")).collect()
            if (r.location, day) != ("Alpha, North", days[1])
        }
        assert len(want) > 2
        assert {tuple(r) for r in BY_DAY[forecaster](log, days[0], days[-1], made).collect()} == want
