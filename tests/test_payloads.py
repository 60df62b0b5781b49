import datetime as dt
import json

from stratocast.operators import payloads as pay
from tests.rows import payloads

FETCHED = dt.datetime(2025, 7, 5, 23, 59, 59, 999999, tzinfo=dt.timezone.utc)


def _body(**overrides):
    # Made-up provider response for the test.
    current = {
        "time": "2025-07-06T09:45",
        "interval": 900,
        "temperature_2m": 19.1,
        "relative_humidity_2m": 36,
        "apparent_temperature": 17.1,
        "precipitation": 0,
        "weather_code": 3,
        "wind_speed_10m": 12.6,
    }
    daily = {"time": ["2025-07-06"], "temperature_2m_max": [21], "temperature_2m_min": [9.6], "weather_code": [1]}
    for key, value in overrides.items():
        section, _, name = key.partition("__")
        target = current if section == "current" else daily
        if value is KeyError:
            target.pop(name)
        else:
            target[name] = value
    return json.dumps({"latitude": 1.0, "longitude": 2.0, "current": current, "daily": daily}, indent=2)


def _row(pid, body, status=200, error=None, location="Alpha, North"):
    return (pid, location, FETCHED, status, body, error, FETCHED)


def test_reasons_in_order(spark):
    rows = [
        _row(1, _body()),
        _row(2, None, status=429, error="Too Many Requests"),
        _row(3, None, status=None, error="timeout"),
        _row(4, _body()[:40]),
        _row(5, _body(current__precipitation=KeyError)),
        _row(6, _body(daily__temperature_2m_min=[])),
        _row(7, _body(current__temperature_2m=None, current__weather_code=57)),
        _row(8, "[1, 2, 3]"),
        _row(9, json.dumps({"daily": {"temperature_2m_min": [1.0], "temperature_2m_max": [2.0]}})),
        _row(1, _body()),
    ]
    out = {r.payload_id: r.reason for r in pay.reject_bad_payloads(payloads(spark, rows)).collect()}
    assert out == {2: "request_failed", 3: "request_failed", 4: "malformed_json", 5: "missing_key", 6: "empty_daily", 8: "malformed_json", 9: "missing_key"}
    counts = {(r.location, r.reason): r.rejects for r in pay.reject_reason_counts(payloads(spark, rows)).collect()}
    assert counts[("Alpha, North", "request_failed")] == 2


def test_flatten_values_nulls_and_unknown_codes(spark):
    rows = [_row(1, _body()), _row(7, _body(current__temperature_2m=None, current__weather_code=57)), _row(7, _body(current__temperature_2m=None, current__weather_code=57))]
    flat = {r.payload_id: r for r in pay.flatten_payloads(payloads(spark, rows)).collect()}
    assert len(pay.flatten_payloads(payloads(spark, rows)).collect()) == 3
    one = flat[1]
    assert (one.date, one.time_utc, one.temperature_c, one.humidity_pct, one.precipitation_mm) == (dt.date(2025, 7, 5), "23:59:59", 19.1, 36.0, 0.0)
    assert (one.day_min_c, one.day_max_c, one.conditions) == (9.6, 21.0, "Overcast")
    assert flat[7].temperature_c is None and flat[7].conditions == "Unknown"
    assert pay.accepted_log_rows(payloads(spark, rows)).count() == 2


def test_stamp_does_not_depend_on_session_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
        r = pay.stamp_utc(payloads(spark, [_row(1, _body())])).collect()[0]
        assert (r.date, r.time_utc) == (dt.date(2025, 7, 5), "23:59:59")
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_latest_reading_prefers_fetch_time_then_id(spark):
    later = FETCHED + dt.timedelta(hours=1)
    rows = [
        (1, "Alpha, North", later, 200, _body(current__temperature_2m=1.0), None, later),
        (2, "Alpha, North", later, 200, _body(current__temperature_2m=2.0), None, FETCHED),
        (3, "Alpha, North", FETCHED, 200, _body(current__temperature_2m=3.0), None, later),
        (4, "Alpha, North", later + dt.timedelta(hours=1), 500, None, "boom", later),
    ]
    r = pay.latest_reading_per_location(payloads(spark, rows)).collect()
    assert [(x.temperature_c, x.fetched_at.replace(tzinfo=None)) for x in r] == [(2.0, later.replace(tzinfo=None))]


def test_daily_series_from_payloads_keeps_first_fetch_of_utc_day(spark):
    early = FETCHED - dt.timedelta(hours=2)
    rows = [_row(5, _body(current__temperature_2m=5.0)), (6, "Alpha, North", early, 200, _body(current__temperature_2m=6.0), None, FETCHED)]
    out = pay.daily_series_from_payloads(payloads(spark, rows)).collect()
    assert [(r.payload_id, r.temperature_c) for r in out] == [(6, 6.0)]


def test_extremes_and_codes(spark):
    rows = [_row(1, _body()), _row(2, _body(daily__temperature_2m_max=[None, 3.0])), _row(3, _body(current__weather_code=None))]
    ext = {r.payload_id: (r.day_min_c, r.day_max_c) for r in pay.daily_extremes(payloads(spark, rows)).collect()}
    assert ext == {1: (9.6, 21.0), 2: (9.6, None), 3: (9.6, 21.0)}
    codes = {r.payload_id: (r.weather_code, r.conditions) for r in pay.decode_payload_conditions(payloads(spark, rows)).collect()}
    assert codes == {1: (3, "Overcast"), 2: (3, "Overcast"), 3: (None, "Unknown")}


def test_body_is_parsed_once_per_row(spark):
    plan = pay.flatten_payloads(payloads(spark, [_row(1, _body())]))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("parseJson") == 1


def test_text_after_the_object_and_daily_values_that_are_no_arrays_are_rejected(spark):
    bodies = [_body() + end for end in (' {"x":1}', " junk }", "}", ', {"x":1}', "  \n")]
    bodies += [_body(daily__temperature_2m_min=5), _body(daily__temperature_2m_max=None), _body() + ',"end"] }']
    out = {r.payload_id: r.reason for r in pay.reject_bad_payloads(payloads(spark, [_row(i, b) for i, b in enumerate(bodies)])).collect()}
    assert out == {0: "malformed_json", 1: "malformed_json", 2: "malformed_json", 3: "malformed_json", 5: "empty_daily", 6: "empty_daily", 7: "malformed_json"}
    assert {r.payload_id for r in pay.decode_payload_conditions(payloads(spark, [_row(i, b) for i, b in enumerate(bodies)])).collect()} == {4, 5, 6}


def test_provider_forecasts_are_compared_with_the_days_they_foretold(spark):
    def body(day, highs, lows):
        days = [f"2025-07-{day + k:02d}" for k in range(len(highs))]
        return _body(daily__time=days, daily__temperature_2m_max=highs, daily__temperature_2m_min=lows)

    at = lambda day, hour: dt.datetime(2025, 7, day, hour, tzinfo=dt.timezone.utc)
    row = lambda pid, when, text: (pid, "A, x", when, 200, text, None, when)
    rows = [
        row(1, at(1, 6), body(1, [20, 22, 25], [10, 11, None])),
        row(2, at(1, 9), body(1, [99, 99, 99], [0, 0, 0])),
        row(3, at(2, 6), body(2, [21, 28], [12, 13])),
        row(4, at(3, 6), body(3, [26], [14])),
        row(5, at(4, 6), _body(daily__time=[])),
    ]
    got = {r.days_ahead: (r.pairs, r.max_mae_c, r.min_mae_c) for r in pay.provider_forecast_error(payloads(spark, rows)).collect()}
    assert got == {1: (2, 1.5, 1.0)}
