"""Cycles without a single SQL statement, checked against brute-force versions."""

import datetime as dt
import math

from pyspark.sql import functions as F

from stratocast import jobs
from stratocast.operators import ledger as led
from stratocast.operators import payloads as pay
from stratocast.operators.forest import persistence_forecasts, persistence_forecasts_by_day
from stratocast.plans import cycles
from stratocast.sources import ledger_store
from stratocast.sources.log import read_log
from stratocast.sources.storage import work_dir
from tests.compare import duckdb_result
from tests.rows import D0, ledger, obs, observations, payloads
from tests.test_payloads import _body, _row

DAY = dt.timedelta(days=1)


def _brute_backfill(rows, start_ledger, start, end):
    """Day-by-day persistence cycle in plain Python over (date, time, location, temp, ...) rows."""
    ledger_rows = [list(r) for r in start_ledger]
    day = start
    while day <= end:
        seen = sorted(r for r in rows if r[0] <= day)
        daily = {}
        for r in sorted(seen, key=lambda r: (r[2], r[0], r[1], tuple((v is not None, v) for v in r[3:]))):
            daily.setdefault((r[2], r[0]), r)
        for row in ledger_rows:
            if row[4] is None:
                match = daily.get((row[0], row[2]))
                if match is not None and match[3] is not None:
                    row[4] = match[3]
                    row[5] = round(abs(row[3] - match[3]) + 1e-12, 2)
        for loc in sorted({k[0] for k in daily}):
            series = [daily[k] for k in sorted(daily) if k[0] == loc]
            if any(r[0] == loc and r[2] == day + DAY for r in ledger_rows):
                continue
            temps = [s[3] for s in series]
            feats_ok = []
            for i in range(len(series)):
                window = temps[max(0, i - 7) : i]
                complete = i >= 7 and all(t is not None for t in window) and all(v is not None for v in series[i][3:10])
                feats_ok.append(complete)
            training = sum(1 for i in range(len(series) - 1) if feats_ok[i] and temps[i + 1] is not None)
            if len(series) >= 10 and training >= 5 and feats_ok[-1]:
                ledger_rows.append([loc, day, day + DAY, round(temps[-1], 2), None, None])
        day += DAY
    return sorted(tuple(r) for r in ledger_rows)


def test_backfill_equals_day_by_day_brute_force(spark):
    rows = []
    for i in range(26):
        t = float((i * 7) % 11) + 0.5
        rows.append(obs(D0 + i * DAY, "06:00:00", location="A, x", t=t))
        if i % 4 == 0:
            rows.append(obs(D0 + i * DAY, "03:00:00", location="A, x", t=t - 3))
        if i not in (18, 21):
            rows.append(obs(D0 + i * DAY, location="B, y", t=None if i == 12 else float(i % 6)))
    start_rows = [("A, x", D0 + 17 * DAY, D0 + 18 * DAY, 4.25, None, None), ("B, y", D0 + 20 * DAY, D0 + 21 * DAY, 1.0, None, None)]
    start, end = D0 + 16 * DAY, D0 + 24 * DAY
    got = cycles.replay_cycles(observations(spark, rows), ledger(spark, start_rows), start, end, work_dir(spark, "test-backfill"), persistence_forecasts)
    assert sorted(tuple(r) for r in got.collect()) == _brute_backfill(rows, start_rows, start, end)


def test_forest_cycle_differs_from_persistence_only_in_new_values(spark, sf001):
    as_of = dt.date(2025, 12, 31)
    forest = jobs.forecast_cycle(spark, sf001)
    persistence_rows = duckdb_result(sf001, led.PERSISTENCE_FORECAST_CYCLE_SQL)[1]

    def key(r, keep_value):
        value = r[3] if keep_value else None
        return (r[0], r[1], r[2], value, r[4], None if r[5] is None else round(r[5], 6))

    is_new = lambda r: r[1] == as_of and r[4] is None and r[2] == as_of + DAY
    got = sorted((key(tuple(r), not is_new(tuple(r))) for r in forest.collect()), key=str)
    want = sorted((key(r, not is_new(r)) for r in persistence_rows), key=str)
    assert got == want

    bounds = {
        r.location: (r.lo, r.hi)
        for r in jobs.training_rows(spark, sf001).where(F.col("date") <= F.lit(as_of)).groupBy("location").agg(F.min("target").alias("lo"), F.max("target").alias("hi")).collect()
    }
    made_today = (F.col("predicted_on") == F.lit(as_of)) & (F.col("target_date") == F.lit(as_of + DAY))
    new = forest.where(made_today).exceptAll(jobs._ledger(spark, sf001).where(made_today)).collect()
    assert new and all(is_new(tuple(r)) for r in new)
    for r in new:
        lo, hi = bounds[r.location]
        assert math.floor(lo * 100) / 100 - 1e-9 <= r.predicted_temp_c <= math.ceil(hi * 100) / 100 + 1e-9


def test_ingest_skips_rows_already_logged(spark):
    landing = payloads(spark, [_row(1, _body()), _row(2, _body(current__temperature_2m=5.0))])
    out = work_dir(spark, "test-ingest")
    first = cycles.ingest_cycle(landing, f"{out}/log", f"{out}/rejects")
    assert first.count() == 2
    again = cycles.ingest_cycle(landing, f"{out}/log", f"{out}/rejects", existing_log=read_log(spark, f"{out}/log"))
    assert again.count() == 0 and read_log(spark, f"{out}/log").count() == 2


def _history(days):
    """Made-up daily readings of two places."""
    rows = [obs(D0 + i * DAY, location=place, t=float((i * step) % 11)) for i in range(days) for place, step in (("A, x", 7), ("B, y", 5))]
    return rows


def test_two_daily_runs_in_one_store_equal_a_backfill(spark, tmp_path):
    log, start = observations(spark, _history(20)), ledger(spark, [("A, x", D0 + 14 * DAY, D0 + 15 * DAY, 1.0, None, None)])
    tables, store = str(tmp_path / "tables"), work_dir(spark, "test-two-runs")
    log.write.parquet(f"{tables}/observations.parquet")
    start.write.parquet(f"{tables}/forecasts.parquet")
    first, second = D0 + 16 * DAY, D0 + 17 * DAY
    jobs.persistence_forecast_cycle(spark, tables, first, store)
    got = jobs.persistence_forecast_cycle(spark, tables, second, store)
    want = jobs.backfill_persistence_ledger(spark, tables, first, second)
    assert sorted(got.collect(), key=str) == sorted(want.collect(), key=str)
    assert got.where(F.col("predicted_on") == F.lit(first)).count() == 2
    by_location, overall = ledger_store.read_accuracy(spark, store)
    assert by_location.count() == 2 and overall.first().scored == 3


def test_daily_cycle_runs_again_in_the_same_folder(spark, tmp_path):
    tables, out = str(tmp_path / "tables"), work_dir(spark, "test-daily-again")
    observations(spark, _history(20)).write.parquet(f"{tables}/observations.parquet")
    ledger(spark, []).write.parquet(f"{tables}/forecasts.parquet")
    payloads(spark, [_row(1, _body()), _row(2, "{", location="B, y")]).write.parquet(f"{tables}/payloads.parquet")
    jobs.daily_cycle(spark, tables, D0 + 16 * DAY, out)
    jobs.daily_cycle(spark, tables, D0 + 17 * DAY, out)
    assert read_log(spark, f"{out}/ingested").count() == 1
    assert spark.read.parquet(f"{out}/rejects").count() == 1
    made = {r.predicted_on for r in ledger_store.read_ledger(spark, f"{out}/ledger").collect()}
    assert made == {D0 + 16 * DAY, D0 + 17 * DAY}


def test_replay_sees_places_logged_after_an_earlier_run(spark):
    store, day = work_dir(spark, "test-replay-log"), D0 + 16 * DAY
    rows = _history(18)
    cycles.persistence_forecast_cycle(observations(spark, [r for r in rows if r[2] == "A, x"]), ledger(spark, []), day, store)
    got = cycles.replay_cycles(observations(spark, rows), ledger(spark, []), day, day, store, persistence_forecasts)
    assert sorted(r.location for r in got.collect()) == ["A, x", "B, y"]


def test_empty_log_leaves_the_ledger_as_it_is(spark):
    start = ledger(spark, [("A, x", D0, D0 + DAY, 1.0, None, None)])
    result = cycles.forecast_cycle(observations(spark, []), start, D0, work_dir(spark, "test-empty"))
    assert result.ledger.collect() == start.collect() and result.version is None


def _landing(days, late=()):
    """Made-up payloads: one per day, landed at once or, for the days in ``late``, a day later."""
    rows = []
    for i in range(days):
        fetched = dt.datetime.combine(D0 + i * DAY, dt.time(6), dt.timezone.utc)
        body = _body(current__temperature_2m=float((i * 7) % 11))
        rows.append((i, "A, x", fetched, 200, body, None, fetched + DAY * (i in late)))
    return rows + [(500, "A, x", rows[-1][2], 200, "{", None, rows[-1][2]), rows[3]]


def test_daily_cycles_carry_over_and_resume(spark):
    landing, start, end = payloads(spark, _landing(20, late=(17,))), D0 + 16 * DAY, D0 + 19 * DAY
    whole, stopped = work_dir(spark, "test-whole"), work_dir(spark, "test-stopped")
    want = cycles.run_daily_cycles(landing, start, end, whole, persistence_forecasts).collect()
    cycles.run_daily_cycles(landing, start, start + DAY, stopped, persistence_forecasts)
    got = cycles.run_daily_cycles(landing, start, end, stopped, persistence_forecasts).collect()
    assert sorted(got) == sorted(want)
    by_day = {r.run_date: r for r in want}
    assert [by_day[start + i * DAY].logged for i in range(4)] == [17, 0, 2, 1]
    assert by_day[end].predicted_temp_c == (19 * 7) % 11 and by_day[end].scored == 3
    again = cycles.run_daily_cycles(landing, start, end, whole, persistence_forecasts).collect()
    assert sorted(again) == sorted(want)
    # Two ranges one after the other equal one range over both.
    parts = [(start, start + DAY), (start + 2 * DAY, end)]
    later = [r for first, last in parts for r in cycles.run_daily_cycles(landing, first, last, f"{whole}-later", persistence_forecasts).collect()]
    assert sorted(later) == sorted(want)


def test_daily_runs_forecast_in_one_job_what_each_day_would_forecast(spark):
    # Made up for the test: the day before a run lands late or never, and an earlier reading of a logged day lands afterwards.
    landing = _landing(20, late=(15, 17))
    early = dt.datetime.combine(D0 + 16 * DAY, dt.time(3), dt.timezone.utc)
    landing.append((600, "A, x", early, 200, _body(current__temperature_2m=-9.0), None, early + 2 * DAY))
    start, end, calls = D0 + 15 * DAY, D0 + 19 * DAY, []

    def counted(*given):
        calls.append(given)
        return persistence_forecasts_by_day(*given)

    def forecaster(features):
        raise AssertionError("a day was forecast on its own")

    cycles.BY_DAY[forecaster] = counted
    got = cycles.run_daily_cycles(payloads(spark, landing), start, end, work_dir(spark, "test-one-job"), forecaster).collect()
    del cycles.BY_DAY[forecaster]
    assert len(calls) == 1
    for row in got:
        midnight = dt.datetime.combine(row.run_date + DAY, dt.time(), dt.timezone.utc)
        known = pay.accepted_log_rows(payloads(spark, [r for r in landing if r[6] < midnight])).drop("payload_id")
        alone = cycles.persistence_forecast_cycle(known, ledger(spark, []), row.run_date, work_dir(spark, "test-alone"))
        assert [r.predicted_temp_c for r in alone.new_rows.collect()] == [v for v in [row.predicted_temp_c] if v is not None]


def test_missing_days_are_recovered_once(spark, tmp_path):
    tables, out = str(tmp_path), work_dir(spark, "test-recover")
    payloads(spark, _landing(6)).write.parquet(f"{tables}/payloads.parquet")
    observations(spark, [obs(D0 + i * DAY, location="A, x", t=None) for i in (0, 1, 3)]).write.parquet(f"{tables}/observations.parquet")
    waiting = ("A, x", D0 + DAY, D0 + 2 * DAY, 1.0, None, None)
    ledger(spark, [waiting, waiting, ("A, x", D0, D0 + DAY, 1.0, None, None)]).write.parquet(f"{tables}/forecasts.parquet")
    got = jobs.recover_missing_days(spark, tables, out).collect()
    assert {(r.date - D0).days: r.scored for r in got} == {2: 2, 4: 0, 5: 0}
    saved = ledger_store.read_ledger(spark, f"{out}/ledger").collect()
    assert sorted((r.actual_temp_c or 0, r.abs_error_c or 0) for r in saved) == [(0, 0), (3.0, 2.0), (3.0, 2.0)]
    assert jobs.recover_missing_days(spark, tables, out).count() == 0
