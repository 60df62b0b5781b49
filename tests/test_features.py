import datetime as dt
import math

import pytest

from stratocast.operators import features
from stratocast.operators.series import first_reading_per_day
from tests.rows import D0, obs, observations, series_rows


def _features(spark, rows):
    return features.feature_table(first_reading_per_day(observations(spark, rows)))


def test_ramp_lags_rolling_and_target(spark):
    rows = series_rows([float(i) for i in range(1, 9)])
    out = {r.date: r for r in _features(spark, rows).collect()}
    last = out[D0 + dt.timedelta(days=7)]
    assert (last.lag_1, last.lag_2, last.lag_3, last.lag_5, last.lag_7) == (7.0, 6.0, 5.0, 3.0, 1.0)
    assert last.rolling_mean_3 == pytest.approx(6.0)
    assert last.rolling_mean_7 == pytest.approx(4.0)
    assert last.rolling_std_7 == pytest.approx(2.160247, abs=1e-6)
    assert last.target is None
    seventh = out[D0 + dt.timedelta(days=6)]
    assert seventh.rolling_mean_7 is None and seventh.rolling_std_7 is None and seventh.target == 8.0


def test_gap_counts_rows_not_days(spark):
    rows = [obs(D0, t=10.0), obs(D0 + dt.timedelta(days=1), t=20.0), obs(D0 + dt.timedelta(days=3), t=40.0)]
    out = {r.date: r for r in _features(spark, rows).collect()}
    assert out[D0 + dt.timedelta(days=1)].target == 40.0
    assert out[D0 + dt.timedelta(days=3)].lag_1 == 20.0


def test_null_temperature_nulls_every_frame_containing_it(spark):
    temps = [float(i) for i in range(1, 13)]
    temps[3] = None
    out = sorted(_features(spark, series_rows(temps)).collect(), key=lambda r: r.date)
    for i, r in enumerate(out):
        in_3 = i - 3 <= 3 <= i - 1
        in_7 = i - 7 <= 3 <= i - 1
        if in_3:
            assert r.rolling_mean_3 is None
        if in_7:
            assert r.rolling_mean_7 is None and r.rolling_std_7 is None
    assert out[4].lag_1 is None and out[2].target is None


def test_seasonal_encoding_on_a_circle(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 1),), (dt.date(2024, 12, 31),)], "date date")
    out = {r.date: r for r in features.seasonal_encoding(df).collect()}
    r = out[dt.date(2024, 12, 31)]
    assert r.day_of_year == 366
    assert r.doy_sin == pytest.approx(math.sin(2 * math.pi * 366 / 365.25))
    assert out[dt.date(2024, 1, 1)].doy_cos == pytest.approx(math.cos(2 * math.pi / 365.25))


def test_gates(spark):
    def status(n_days):
        rows = series_rows([float(i % 5) for i in range(n_days)])
        return features.forecast_eligibility(_features(spark, rows)).collect()[0].status

    assert status(9) == "too_little_history"
    assert status(10) == "too_few_training_rows"
    assert status(12) == "too_few_training_rows"
    assert status(13) == "eligible"


def test_incomplete_latest_row_fails_the_last_gate(spark):
    rows = series_rows([float(i % 4) for i in range(20)])
    rows[-1] = obs(rows[-1][0], t=3.0, humidity_pct=None)
    r = features.forecast_eligibility(_features(spark, rows)).collect()[0]
    assert (r.days, r.complete, r.status) == (20, False, "latest_row_incomplete")
    latest = features.latest_feature_row(_features(spark, rows)).collect()[0]
    assert latest.date == rows[-1][0] and latest.complete is False


def test_condition_vocabulary_and_indicators(spark):
    rows = series_rows([1.0, 2.0, 3.0, 4.0])
    rows[0] = obs(rows[0][0], t=1.0, conditions="Overcast")
    rows[1] = obs(rows[1][0], t=2.0, conditions=None)
    rows.append(obs(rows[2][0], "23:00:00", t=9.0, conditions="Heavy rain"))
    daily = first_reading_per_day(observations(spark, rows))
    vocab = [(r.position, r.condition, r.column_name) for r in features.condition_vocabulary(daily).orderBy("position").collect()]
    assert vocab == [(1, "Clear sky", "cond_Clear sky"), (2, "Overcast", "cond_Overcast")]
    hot = features.one_hot_conditions(daily).collect()
    assert len(hot) == 8
    per_row = {}
    for r in hot:
        per_row.setdefault(r.date, 0.0)
        per_row[r.date] += r.value
    assert per_row[rows[1][0]] == 0.0 and sum(per_row.values()) == 3.0


def test_feature_pipeline_needs_one_exchange_after_the_daily_reduction(spark):
    df = _features(spark, series_rows([1.0, 2.0]))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") <= 2
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_eligibility_timeline_matches_day_by_day_gates(spark):
    temps = [float(i % 5) for i in range(18)]
    rows = series_rows(temps) + series_rows([2.0] * 9, location="Short, x")
    rows[14] = obs(rows[14][0], t=4.0, humidity_pct=None)
    daily = first_reading_per_day(observations(spark, rows))
    timeline = {r.location: r for r in features.eligibility_timeline(daily).collect()}
    first = {}
    for i in range(18):
        day = D0 + dt.timedelta(days=i)
        for r in features.forecast_eligibility(features.feature_table(daily.where(daily.date <= day))).collect():
            if r.status == "eligible":
                first.setdefault(r.location, day)
    assert timeline["Alpha, North"].first_eligible_on == first["Alpha, North"]
    assert timeline["Alpha, North"].enough_history_on == D0 + dt.timedelta(days=9)
    assert timeline["Short, x"].enough_history_on is None and "Short, x" not in first


def test_missing_reading_column_refuses_and_missing_conditions_still_forecasts(spark):
    from stratocast.operators.forest import forest_forecasts

    daily = first_reading_per_day(observations(spark, series_rows([float(i % 5) for i in range(20)])))
    no_humidity = features.with_gates(features.with_features(daily.drop("humidity_pct")))
    assert {r.status for r in no_humidity.collect()} == {"missing_columns"}
    short = features.with_gates(features.with_features(daily.drop("humidity_pct").where(daily.date < D0 + dt.timedelta(days=5))))
    assert {r.status for r in short.collect()} == {"too_little_history"}
    no_conditions = features.with_gates(features.with_features(daily.drop("conditions")))
    assert forest_forecasts(no_conditions.where("status = 'eligible'")).count() == 1


def test_condition_transitions_count_next_rows(spark):
    rows = series_rows([1.0, 2.0, 3.0, 4.0, 5.0])
    conds = ["Fog", "Fog", "Overcast", None, "Fog"]
    rows = [obs(r[0], t=r[3], conditions=c) for r, c in zip(rows, conds)]
    daily = first_reading_per_day(observations(spark, rows))
    out = sorted((r.from_condition, r.to_condition, r.transitions) for r in features.condition_transitions(daily).collect())
    assert out == [("Fog", "Fog", 1), ("Fog", "Overcast", 1)]
