"""Streams equal the batch result whatever the batch split and arrival order, across a restart."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from stratocast.operators import ledger as led
from stratocast.operators import payloads as pay
from stratocast.operators.series import first_reading_per_day
from stratocast.plans import cycles
from stratocast.sources import ledger_store
from stratocast.sources.storage import work_dir
from stratocast.sources.tables import TABLE_SCHEMAS, read_table, stream_table
from stratocast.streaming import ingest, series
from stratocast.streaming import ledger as stream_ledger

AS_OF = "2025-12-31"


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def _write_parts(df, inbox, parts, which):
    """Write the chosen of ``parts`` hash-split slices of ``df`` into ``inbox``, one folder each.

    The slices hold rows in no time order, so arrival order differs from event order.
    """
    part = (F.xxhash64(*df.columns) % parts + parts) % parts
    for i in which:
        df.where(part == i).coalesce(1).write.parquet(f"{inbox}/part-{i}")


def _stream(spark, name, path):
    return spark.readStream.schema(TABLE_SCHEMAS[name]).option("maxFilesPerTrigger", 1).parquet(path)


def _run_in_two_stops(spark, name, df, runner, parts=4):
    """Feed half of the slices, stop, then land the rest and restart from the checkpoint."""
    root = work_dir(spark, "test-stream")
    inbox = f"{root}/inbox"
    _write_parts(df, inbox, parts, range(parts // 2))
    runner(_stream(spark, name, f"{inbox}/*"), root)
    _write_parts(df, inbox, parts, range(parts // 2, parts))
    runner(_stream(spark, name, f"{inbox}/*"), root)
    return root


def _same(a, b):
    assert sorted(a.collect()) == sorted(b.collect())


def test_stream_daily_series(spark, small):
    obs = read_table(spark, small, "observations")
    root = _run_in_two_stops(spark, "observations", obs, lambda s, r: series.stream_daily_series(s, f"{r}/cand", f"{r}/ck"))
    _same(series.read_daily_series(spark, f"{root}/cand"), first_reading_per_day(obs))


def test_stream_ingest_and_reports(spark, small):
    payloads = read_table(spark, small, "payloads")
    # Re-deliver every tenth payload again so copies land in other files.
    copies = payloads.unionByName(payloads.where(F.col("payload_id") % 10 == 0))

    def run(s, r):
        ingest.stream_ingest(s, f"{r}/landed", f"{r}/rejects", f"{r}/ck")

    root = _run_in_two_stops(spark, "payloads", copies, run)
    _same(ingest.read_landed(spark, f"{root}/landed"), pay.accepted_log_rows(payloads))
    _same(ingest.read_rejects(spark, f"{root}/rejects"), pay.reject_bad_payloads(payloads))

    root = _run_in_two_stops(spark, "payloads", copies, lambda s, r: ingest.stream_reject_counts(s, f"{r}/c", f"{r}/ck"))
    _same(ingest.read_reject_counts(spark, f"{root}/c"), pay.reject_reason_counts(payloads))

    root = _run_in_two_stops(spark, "payloads", copies, lambda s, r: ingest.stream_latest_reading(s, f"{r}/l", f"{r}/ck"))
    _same(ingest.read_latest_reading(spark, f"{root}/l"), pay.latest_reading_per_location(payloads))


def test_stream_scoring_and_persistence_cycle(spark, small):
    obs = read_table(spark, small, "observations")
    start = read_table(spark, small, "forecasts")

    def score(s, r):
        stream_ledger.stream_score_forecasts(s, start, f"{r}/ledger", f"{r}/cand", f"{r}/ck")

    root = _run_in_two_stops(spark, "observations", obs, score)
    _same(ledger_store.read_ledger(spark, f"{root}/ledger"), led.score_forecasts(start, first_reading_per_day(obs)))

    def cycle(s, r):
        stream_ledger.stream_persistence_cycle(s, start, AS_OF, f"{r}/ledger", f"{r}/cand", f"{r}/ck")

    root = _run_in_two_stops(spark, "observations", obs, cycle)
    batch = cycles.persistence_forecast_cycle(obs, start, AS_OF, work_dir(spark, "test-batch-cycle")).ledger
    _same(ledger_store.read_ledger(spark, f"{root}/ledger"), batch)


def test_stream_forest_cycle_refits_only_touched_locations(spark, small):
    from stratocast.operators.forest import forest_forecasts

    obs = read_table(spark, small, "observations")
    start = read_table(spark, small, "forecasts").where(F.col("target_date") < F.lit("2025-12-20"))
    as_of = "2025-12-20"

    def cycle(s, r):
        stream_ledger.stream_forecast_cycle(s, start, as_of, f"{r}/ledger", f"{r}/cand", f"{r}/ck", forest_forecasts)

    root = _run_in_two_stops(spark, "observations", obs, cycle)
    streamed = ledger_store.read_ledger(spark, f"{root}/ledger")
    batch = cycles.forecast_cycle(obs, start, as_of, work_dir(spark, "test-batch-forest")).ledger
    _same(streamed, batch)
    assert streamed.where(F.col("predicted_on") == F.lit(as_of)).count() > 0


def test_forecast_stream_reduces_a_batch_once(spark, small, monkeypatch):
    plans, candidates = [], stream_ledger.forecast_candidates

    def planned(daily, *args, **more):
        plans.append(daily._jdf.queryExecution().optimizedPlan().toString())
        return candidates(daily, *args, **more)

    monkeypatch.setattr(stream_ledger, "forecast_candidates", planned)
    root = work_dir(spark, "reduced_once")
    stream = stream_table(spark, small, "observations")
    stream_ledger.stream_persistence_cycle(stream, read_table(spark, small, "forecasts"), "2025-12-31", f"{root}/ledger", f"{root}/cand", f"{root}/ck")
    assert plans and not any("row_number" in plan for plan in plans)


def test_daily_series_with_compaction_every_batch(spark, small):
    obs = read_table(spark, small, "observations")

    def run(s, r):
        series.stream_daily_series(s, f"{r}/cand", f"{r}/ck", compact_every=1)

    root = _run_in_two_stops(spark, "observations", obs, run)
    _same(series.read_daily_series(spark, f"{root}/cand"), first_reading_per_day(obs))


def test_cycle_moves_on_to_the_next_day(spark):
    """Two days from one checkpoint equal two batch runs, though only one place is read on the second day."""
    from tests.rows import D0, ledger, obs, observations

    day = lambda i: D0 + dt.timedelta(days=i)
    rows = [obs(day(i), location=place, t=float(i % 5)) for i in range(17) for place in ("A, x", "B, y")]
    late = [obs(day(17), location="A, x", t=9.0)]
    root, start = work_dir(spark, "test-next-day"), ledger(spark, [])
    for more, as_of in ((rows, day(16)), (late, day(17)), ([], day(18))):
        if more:
            observations(spark, more).coalesce(1).write.parquet(f"{root}/inbox/{as_of}")
        stream = _stream(spark, "observations", f"{root}/inbox/*")
        stream_ledger.stream_persistence_cycle(stream, start, as_of, f"{root}/ledger", f"{root}/cand", f"{root}/ck")
    want = start
    for log, as_of in ((rows, day(16)), (rows + late, day(17)), (rows + late, day(18))):
        want = cycles.persistence_forecast_cycle(observations(spark, log), want, as_of, f"{root}/batch").ledger
    got = ledger_store.read_ledger(spark, f"{root}/ledger")
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect())) and got.count() == 6


def test_new_checkpoint_loses_nothing(spark):
    from stratocast.streaming.runner import compact_updates
    from tests.rows import D0, obs, observations

    root = work_dir(spark, "test-new-checkpoint")
    for i, place in enumerate(("A, x", "B, y", "C, z")):
        observations(spark, [obs(D0, location=place, t=float(i))]).coalesce(1).write.parquet(f"{root}/inbox/{i}")
        series.stream_daily_series(_stream(spark, "observations", f"{root}/inbox/*"), f"{root}/cand", f"{root}/ck-{i}", compact_every=1)
        series.stream_weekly_means(_stream(spark, "observations", f"{root}/inbox/*"), f"{root}/weeks", f"{root}/weeks-ck-{i}")
        compact_updates(spark, f"{root}/weeks", ["location", "week_ending"])
    assert {r.location for r in series.read_daily_series(spark, f"{root}/cand").collect()} == {"A, x", "B, y", "C, z"}
    assert {r.location: r.temperature_c for r in series.read_weekly_means(spark, f"{root}/weeks").collect()} == {"A, x": 0.0, "B, y": 1.0, "C, z": 2.0}


def test_streams_keep_what_other_jobs_did_to_the_ledger(spark):
    """Another job adds a forecast, scores one and corrects one between two batches; a late reading still rescores the stream's own row."""
    from tests.rows import D0, ledger, obs, observations

    day = lambda i: D0 + dt.timedelta(days=i)
    pending = lambda place, i, t=5.0: (place, day(i - 1), day(i), t, None, None)
    root = work_dir(spark, "test-shared-ledger")
    store = f"{root}/ledger"

    def score(name, rows):
        observations(spark, rows).coalesce(1).write.parquet(f"{root}/inbox/{name}")
        stream = _stream(spark, "observations", f"{root}/inbox/*")
        stream_ledger.stream_score_forecasts(stream, ledger(spark, [pending("A", 1), pending("A", 1), pending("B", 1), pending("A", 2), pending("A", 3)]), store, f"{root}/cand", f"{root}/ck")
        return sorted(map(tuple, ledger_store.read_ledger(spark, store).collect()), key=str)

    score("first", [obs(day(1), "12:00:00", location="A", t=7.0), obs(day(1), location="B", t=6.0)])
    # The other job's changes: a row of A scored by hand, B's score corrected, a forecast added.
    by_hand, corrected, added = ("A", day(1), day(2), 5.0, 1.0, 4.0), ("B", day(0), day(1), 5.0, 9.0, 4.0), pending("A", 4)
    own = [("A", day(0), day(1), 5.0, 7.0, 2.0)] * 2
    ledger_store.save_ledger(ledger(spark, [*own, corrected, by_hand, pending("A", 3), added]), store)
    # A's first day gets an earlier reading, its second and third day their first one, B's first day an earlier one.
    late = [obs(day(1), "01:00:00", location="A", t=8.0), obs(day(2), location="A", t=3.0), obs(day(3), location="A", t=5.5), obs(day(1), "01:00:00", location="B", t=2.0)]
    got = score("second", late)
    want = [("A", day(0), day(1), 5.0, 8.0, 3.0)] * 2 + [corrected, by_hand, ("A", day(2), day(3), 5.0, 5.5, 0.5), added]
    assert got == sorted(want, key=str)
    assert score("third", [obs(day(4), location="A", t=5.0)]) == sorted([*want[:-1], ("A", day(3), day(4), 5.0, 5.0, 0.0)], key=str)


def test_forecast_stream_keeps_rows_scored_and_added_elsewhere(spark):
    from tests.rows import D0, obs, observations, series_rows

    day = lambda i: D0 + dt.timedelta(days=i)
    root = work_dir(spark, "test-shared-cycle")
    store, as_of = f"{root}/ledger", day(16)

    def cycle(name, rows):
        observations(spark, rows).coalesce(1).write.parquet(f"{root}/inbox/{name}")
        stream = _stream(spark, "observations", f"{root}/inbox/*")
        stream_ledger.stream_persistence_cycle(stream, ledger_store.read_ledger(spark, store), as_of, store, f"{root}/cand", f"{root}/ck")
        return {r.location: tuple(r)[1:] for r in ledger_store.read_ledger(spark, store).collect()}

    temps = [float(i % 5) for i in range(17)]
    first = cycle("first", series_rows(temps, location="A") + series_rows(temps, location="B"))
    assert first == {place: (as_of, day(17), 1.0, None, None) for place in "AB"}
    # Another job scores A's forecast and adds one for C.
    other = [("A", as_of, day(17), 1.0, 4.0, 3.0), ("B", *first["B"]), ("C", as_of, day(17), 2.0, None, None)]
    ledger_store.save_ledger(spark.createDataFrame(other, ledger_store.LEDGER_SCHEMA), store)
    late = [obs(as_of, "01:00:00", location=place, t=9.0) for place in "ABC"]
    assert cycle("second", late) == {"A": other[0][1:], "B": (as_of, day(17), 9.0, None, None), "C": other[2][1:]}
