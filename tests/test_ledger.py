import datetime as dt

import pytest

from stratocast.operators import baseline, ledger as led
from stratocast.operators.forest import persistence_forecasts
from stratocast.operators.series import first_reading_per_day
from stratocast.plans import cycles
from stratocast.sources import ledger_store
from stratocast.sources.storage import work_dir
from tests.rows import D0, ledger, obs, observations, series_rows

DAY = dt.timedelta(days=1)


def test_scoring_pending_gap_and_already_scored(spark):
    daily = first_reading_per_day(observations(spark, [obs(D0 + DAY, t=12.0), obs(D0 + 3 * DAY, t=None)]))
    rows = [
        ("Alpha, North", D0, D0 + DAY, 10.25, None, None),
        ("Alpha, North", D0 + DAY, D0 + 2 * DAY, 11.0, None, None),
        ("Alpha, North", D0 + 2 * DAY, D0 + 3 * DAY, 11.0, None, None),
        ("Alpha, North", D0, D0 + DAY, 9.0, 8.0, None),
        ("Alpha, North", D0, D0 + DAY, 10.25, None, None),
    ]
    scored = led.score_forecasts(ledger(spark, rows), daily)
    out = sorted((r.target_date, r.predicted_temp_c, r.actual_temp_c, r.abs_error_c) for r in scored.collect())
    assert out == sorted(
        [
            (D0 + DAY, 10.25, 12.0, 1.75),
            (D0 + DAY, 10.25, 12.0, 1.75),
            (D0 + 2 * DAY, 11.0, None, None),
            (D0 + 3 * DAY, 11.0, None, None),
            (D0 + DAY, 9.0, 8.0, None),
        ]
    )
    again = led.score_forecasts(scored, daily)
    assert sorted(again.collect()) == sorted(scored.collect())


def test_pooled_and_per_location_mae(spark):
    rows = [("A, x", D0, D0 + DAY, 1.0, 2.0, 1.0)] * 3 + [("B, y", D0, D0 + DAY, 1.0, 6.0, 5.0), ("B, y", D0, D0 + DAY, 1.0, 6.0, None)]
    df = ledger(spark, rows)
    overall = led.mae_overall(df).collect()[0]
    assert (overall.mae, overall.scored) == (2.0, 4)
    per = {r.location: (r.mae, r.scored) for r in led.mae_by_location(df).collect()}
    assert per == {"A, x": (1.0, 3), "B, y": (5.0, 1)}
    empty = led.mae_overall(df.limit(0)).collect()[0]
    assert empty.mae is None and empty.scored == 0


def test_duplicate_keys(spark):
    row = ("A, x", D0, D0 + DAY, 1.0, None, None)
    out = led.ledger_duplicate_keys(ledger(spark, [row, row, ("A, x", D0, D0 + DAY, 2.0, None, None), ("A, x", D0, D0 + 2 * DAY, 2.0, None, None)])).collect()
    assert [(r.rows, r.distinct_rows) for r in out] == [(3, 2)]


def test_due_and_rerun_is_a_no_op(spark):
    as_of = D0 + 19 * DAY
    log = observations(spark, series_rows([float(i % 6) for i in range(20)]) + series_rows([1.0] * 20, location="Beta, South"))
    start = ledger(spark, [("Beta, South", as_of, as_of + DAY, 1.0, None, None)])
    assert [r.location for r in led.locations_due(log, start, as_of).collect()] == ["Alpha, North"]
    store = work_dir(spark, "test-rerun")
    first = cycles.persistence_forecast_cycle(log, start, as_of, store).ledger
    assert first.count() == 2
    new = first.where("location = 'Alpha, North'").collect()[0]
    assert (new.predicted_on, new.target_date, new.predicted_temp_c) == (as_of, as_of + DAY, 1.0)
    second = cycles.persistence_forecast_cycle(log, first, as_of, store).ledger
    assert sorted(second.collect()) == sorted(first.collect())
    assert ledger_store.latest_version(spark, store) == 2


def test_stale_history_still_targets_the_day_after_as_of(spark):
    log = observations(spark, series_rows([float(i % 3) for i in range(15)]))
    as_of = D0 + 19 * DAY
    out = cycles.persistence_forecast_cycle(log, ledger(spark, []), as_of, work_dir(spark, "test-stale")).ledger.collect()
    assert [(r.predicted_on, r.target_date) for r in out] == [(as_of, as_of + DAY)]


def test_empty_log_writes_nothing(spark):
    store = work_dir(spark, "test-empty")
    result = cycles.persistence_forecast_cycle(observations(spark, []), ledger(spark, []), D0, store)
    assert result.version is None and ledger_store.latest_version(spark, store) is None


def test_persistence_baseline_needs_consecutive_days(spark):
    rows = [obs(D0, t=1.0), obs(D0 + DAY, t=4.0), obs(D0 + 3 * DAY, t=10.0), obs(D0 + 4 * DAY, t=None)]
    r = baseline.persistence_mae(first_reading_per_day(observations(spark, rows))).collect()[0]
    assert (r.mae, r.pairs) == (3.0, 1)


def test_skill_is_null_when_persistence_is_perfect(spark):
    daily = first_reading_per_day(observations(spark, [obs(D0, t=5.0), obs(D0 + DAY, t=5.0)]))
    out = baseline.skill_vs_persistence(ledger(spark, [("Alpha, North", D0, D0 + DAY, 6.0, 5.0, 1.0)]), daily).collect()[0]
    assert (out.pairs, out.model_mae, out.persistence_mae, out.skill) == (1, 1.0, 0.0, None)


def test_replay_resumes_to_the_same_final_ledger(spark):
    log = observations(spark, series_rows([float((i * 7) % 11) for i in range(30)]))
    start, end = D0 + 20 * DAY, D0 + 26 * DAY
    full = cycles.replay_cycles(log, ledger(spark, []), start, end, work_dir(spark, "test-replay-full"), persistence_forecasts)
    store = work_dir(spark, "test-replay-resume")
    cycles.replay_cycles(log, ledger(spark, []), start, start + 2 * DAY, store, persistence_forecasts)
    resumed = cycles.replay_cycles(log, ledger(spark, []), start, end, store, persistence_forecasts)
    assert sorted(resumed.collect()) == sorted(full.collect())
    rows = full.collect()
    assert len(rows) == 7
    assert sum(r.actual_temp_c is not None for r in rows) == 6
    assert pytest.approx(sorted(r.predicted_on for r in rows)) == [start + i * DAY for i in range(7)]


def test_new_rows_that_repeat_a_key_are_refused(spark):
    existing = ledger(spark, [("A, x", D0, D0 + DAY, 1.0, None, None)])
    clash = ledger(spark, [("A, x", D0, D0 + DAY, 2.0, None, None), ("B, y", D0, D0 + DAY, 2.0, None, None)])
    assert [(r.location, r.target_date) for r in led.new_key_collisions(existing, clash).collect()] == [("A, x", D0 + DAY)]
    with pytest.raises(ValueError):
        led.validate_new_rows(existing, clash)
    led.validate_new_rows(existing, clash.where("location = 'B, y'"))


def test_error_by_condition_of_the_target_day(spark):
    daily = first_reading_per_day(observations(spark, [obs(D0 + DAY, conditions="Fog"), obs(D0 + 2 * DAY, conditions=None)]))
    rows = [("Alpha, North", D0, D0 + DAY, 1.0, 2.0, 1.0), ("Alpha, North", D0, D0 + DAY, 1.0, 4.0, 3.0), ("Alpha, North", D0, D0 + 2 * DAY, 1.0, 2.0, 1.0)]
    out = [(r.condition, r.mae, r.scored, r.locations) for r in led.forecast_error_by_condition(ledger(spark, rows), daily).collect()]
    assert out == [("Fog", 2.0, 2, 1)]


def test_bias_separates_warm_runs_from_noise(spark):
    rows = [("A, x", D0, D0 + DAY, 12.0, 10.0, 2.0), ("A, x", D0, D0 + 2 * DAY, 13.0, 11.0, 2.0), ("B, y", D0, D0 + DAY, 9.0, 10.0, 1.0), ("B, y", D0, D0 + 2 * DAY, 11.0, 10.0, 1.0), ("B, y", D0, D0 + 3 * DAY, 11.0, None, None)]
    out = {r.location: (r.bias, r.error_stddev, r.scored) for r in led.forecast_bias_by_location(ledger(spark, rows)).collect()}
    assert out["A, x"] == (2.0, 0.0, 2)
    assert out["B, y"][0] == 0.0 and out["B, y"][1] == pytest.approx(2 ** 0.5) and out["B, y"][2] == 2

