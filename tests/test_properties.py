"""Properties over generated logs: order independence, no look-ahead, idempotent scoring."""

import datetime as dt
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from stratocast.operators import features
from stratocast.operators import ledger as led
from stratocast.operators.series import first_reading_per_day
from tests.rows import D0, obs, observations

TIMES = st.sampled_from(["00:00:00", "06:30:00", "06:30:00", "23:59:59"])
TEMPS = st.one_of(st.none(), st.integers(-20, 40).map(float))
ROW = st.tuples(st.integers(0, 12), TIMES, st.sampled_from(["A, x", "B, y"]), TEMPS, st.sampled_from([None, "Fog", "Clear sky"]))
LOGS = st.lists(ROW, min_size=1, max_size=40)

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _rows(log):
    return [obs(D0 + dt.timedelta(days=d), t, location=loc, t=temp, conditions=c) for d, t, loc, temp, c in log]


def _brute_daily(rows):
    best = {}
    for r in rows:
        key = (r[2], r[0])
        rank = (r[1],) + tuple((v is not None, v) for v in r[3:])
        if key not in best or rank < best[key][0]:
            best[key] = (rank, r)
    return sorted(v[1] for v in best.values())


@SETTINGS
@given(LOGS, st.randoms())
def test_daily_series_matches_brute_force_in_any_order(spark, log, rnd):
    rows = _rows(log)
    rnd.shuffle(rows)
    got = sorted(tuple(r) for r in first_reading_per_day(observations(spark, rows)).collect())
    assert got == _brute_daily(rows)


@SETTINGS
@given(LOGS, st.integers(1, 12))
def test_features_never_look_ahead(spark, log, cut):
    rows = _rows(log)
    full = features.feature_table(first_reading_per_day(observations(spark, rows)))
    cut_date = D0 + dt.timedelta(days=cut)
    early = features.feature_table(first_reading_per_day(observations(spark, [r for r in rows if r[0] <= cut_date])))
    cols = [c for c in full.columns if c != "target"]
    want = sorted(tuple(r) for r in full.where(full.date <= cut_date).select(*cols).collect())
    assert sorted(tuple(r) for r in early.select(*cols).collect()) == want


@SETTINGS
@given(LOGS, st.lists(st.tuples(st.integers(0, 13), st.integers(-20, 40)), max_size=10))
def test_scoring_twice_changes_nothing(spark, log, forecasts):
    daily = first_reading_per_day(observations(spark, _rows(log)))
    rows = [("A, x", D0, D0 + dt.timedelta(days=d), float(p), None, None) for d, p in forecasts]
    ledger = spark.createDataFrame(rows, "location string, predicted_on date, target_date date, predicted_temp_c double, actual_temp_c double, abs_error_c double")
    once = led.score_forecasts(ledger, daily)
    assert sorted(led.score_forecasts(once, daily).collect()) == sorted(once.collect())
    assert once.count() == len(rows)


# Made-up provider bodies for the test: valid objects, objects with keys dropped or nulled, cut-off text and noise.
_KEYS = ["temperature_2m", "apparent_temperature", "relative_humidity_2m", "wind_speed_10m", "precipitation", "weather_code"]
_VALUES = st.one_of(st.none(), st.integers(-50, 120), st.floats(-50, 50, allow_nan=False), st.text(max_size=3))
_CURRENT = st.dictionaries(st.sampled_from(_KEYS), _VALUES)
_DAILY = st.dictionaries(st.sampled_from(["temperature_2m_min", "temperature_2m_max", "time"]), st.lists(st.one_of(st.none(), st.floats(-40, 40, allow_nan=False)), max_size=3))
_OBJECTS = st.fixed_dictionaries({}, optional={"current": _CURRENT, "daily": _DAILY}).map(json.dumps)
_BODIES = st.one_of(_OBJECTS, _OBJECTS.map(lambda b: b[: len(b) // 2]), st.text(max_size=20), st.just("[1, 2]"), st.none())


@SETTINGS
@given(st.lists(st.tuples(_BODIES, st.sampled_from([200, 200, 200, 429, None])), min_size=1, max_size=25))
def test_every_payload_is_accepted_or_rejected_exactly_once(spark, items):
    from stratocast.operators import payloads as pay
    from tests.rows import payloads

    fetched = dt.datetime(2025, 7, 5, 12, 0, tzinfo=dt.timezone.utc)
    rows = [(i, "A, x", fetched, status, body, None if status == 200 else "failed", fetched) for i, (body, status) in enumerate(items)]
    df = payloads(spark, rows)
    accepted = {r.payload_id for r in pay.flatten_payloads(df).collect()}
    rejected = {r.payload_id: r.reason for r in pay.reject_bad_payloads(df).collect()}
    assert accepted.isdisjoint(rejected)
    assert accepted | set(rejected) == set(range(len(items)))
    for i, (body, status) in enumerate(items):
        if status != 200:
            assert rejected[i] == "request_failed"
        elif body is None:
            assert rejected[i] == "malformed_json"


@SETTINGS
@given(LOGS)
def test_indicators_mark_exactly_the_row_condition(spark, log):
    daily = first_reading_per_day(observations(spark, _rows(log)))
    conditions = {(r.location, r.date): r.conditions for r in daily.collect()}
    totals = {}
    for r in features.one_hot_conditions(daily).collect():
        totals[(r.location, r.date)] = totals.get((r.location, r.date), 0.0) + r.value
        assert r.value == (1.0 if conditions[(r.location, r.date)] == r.condition else 0.0)
    for key, cond in conditions.items():
        assert totals.get(key, 0.0) == (0.0 if cond is None else 1.0)
    vocab = {}
    for r in features.condition_vocabulary(daily).collect():
        vocab.setdefault(r.location, []).append((r.position, r.condition))
    for loc, entries in vocab.items():
        entries.sort()
        assert [p for p, _ in entries] == list(range(1, len(entries) + 1))
        assert [c for _, c in entries] == sorted({c for (l, _), c in conditions.items() if l == loc and c is not None})
