import datetime as dt
import random
from collections import Counter

import pytest

from stratocast.operators.places import FORECAST_ALL_PLACES_SQL, forecast_all_places
from stratocast.plans import cycles, upkeep
from stratocast.schemas import LOCATIONS_SCHEMA
from stratocast.sources import csv, ledger_store
from stratocast.sources.storage import work_dir
from tests.compare import TABLES, assert_same
from tests.rows import D0, ledger, obs, observations, series_rows

DAY = dt.timedelta(days=1)
EVE = dt.date(2025, 12, 31)


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_repair_keeps_one_row_per_forecast_and_sets_the_rest_aside(spark):
    stay = [("A, x", D0, D0 + DAY, 5.0, 7.0, None), ("A, X", D0, D0 + DAY, 1.0, None, 3.0), ("B, y", D0, D0 + DAY, 2.0, 2.5, 9.0)]
    surplus = [("A, x", D0, D0 + DAY, 4.0, None, None), ("A, x", D0 + DAY, D0 + DAY, 1.0, 1.0, 0.0), ("B, y", D0, D0 + DAY, 2.0, 2.5, 9.0)]
    store = work_dir(spark, "repair")
    mended = upkeep.repair_ledger(ledger(spark, stay + surplus), store)
    expected = {("A, x", D0, D0 + DAY, 5.0, 7.0, 2.0), ("A, X", D0, D0 + DAY, 1.0, None, None), ("B, y", D0, D0 + DAY, 2.0, 2.5, 0.5)}
    assert rows(mended) == Counter(expected)
    assert rows(upkeep.surplus_forecasts(spark, store)) == Counter(surplus)
    assert rows(upkeep.repair_ledger(ledger(spark, []), store)) == Counter(expected)
    assert rows(upkeep.surplus_forecasts(spark, store)) == Counter(surplus)
    assert ledger_store.latest_version(spark, store) == 2


@pytest.mark.parametrize("stop_at", [None, "log_rows", "ledger_rows", "kept_log", "report"])
def test_retiring_places_splits_the_tables_even_after_a_stop(spark, monkeypatch, stop_at):
    log_rows = series_rows([float(i % 5) for i in range(20)]) * 2 + series_rows([1.0] * 20, location="Gone, South")
    made = [("Gone, South", D0, D0 + DAY, 1.0, None, None)] * 2 + [("Only, Forecast", D0, D0 + DAY, 1.0, 2.0, 1.0), ("Alpha, North", D0, D0 + DAY, 1.0, None, None)]
    places = spark.createDataFrame([("Alpha, North", 1.0, 1.0), ("gone, south", 2.0, 2.0)], LOCATIONS_SCHEMA)
    log, start, out = observations(spark, log_rows), ledger(spark, made), work_dir(spark, "retire")
    if stop_at:
        write = upkeep._written

        def stopping(frame, step):
            if step.endswith(stop_at):
                raise InterruptedError(step)
            return write(frame, step)

        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(upkeep, "_written", stopping)
            upkeep.retire_locations(places, log, start, out)
    report = upkeep.retire_locations(places, log, start, out)
    expected = Counter([("Gone, South", 20, D0 + 19 * DAY, 2, 2), ("Only, Forecast", 0, None, 1, 0)])
    assert rows(report) == expected
    assert upkeep.retire_locations(places, log, start, out).count() == 0
    kept, kept_ledger = upkeep.kept_log(spark, out, log), ledger_store.read_ledger(spark, f"{out}/ledger")
    old, old_ledger = upkeep.archived_rows(spark, out)
    assert rows(kept) + rows(old) == rows(log) and rows(kept_ledger) + rows(old_ledger) == rows(start)
    assert {r.location for r in old.collect()} == {"Gone, South"}
    later = cycles.persistence_forecast_cycle(kept, kept_ledger, D0 + 19 * DAY, work_dir(spark, "after"))
    assert {r.location for r in later.new_rows.collect()} == {"Alpha, North"}


def test_csv_import_sets_bad_lines_aside_and_never_repeats_a_file(spark, tmp_path):
    # Made up for the test: a log in which some lines were damaged on purpose.
    header = ",".join(csv.OBSERVATION_COLUMNS)
    good = '2024-01-01,06:00:00,"Sankt ""Pölten"", Ost",-1.5,,50,1e1,0,NaN,5,Clear sky'
    bad = {
        "2024-01-01,06:00:00,Alpha": "field_count",
        "": "field_count",
        good + ",more": "field_count",
        good.replace("2024-01-01", "01/01/2024"): "bad_date",
        good.replace("2024-01-01", "2024-02-30"): "bad_date",
        good.replace("-1.5", "n/a"): "bad_reading",
        good.replace("-1.5", "1.5d"): "bad_reading",
        header: "repeated_header",
    }
    source = tmp_path / "in"
    source.mkdir()
    (source / "a.csv").write_text("\r\n".join([header, good, *bad, good]) + "\r\n")
    (source / "b.csv").write_text("﻿" + header + "\n" + good)
    log, aside = f"{tmp_path}/log", f"{tmp_path}/aside"
    row = (D0, "06:00:00", 'Sankt "Pölten", Ost', -1.5, None, 50.0, 10.0, 0.0, None, 5.0, "Clear sky")
    for _ in range(2):
        assert rows(csv.import_csv_log(spark, str(source), log, aside)) == Counter({row: 3})
        assert rows(spark.read.parquet(aside).select("line", "reason")) == Counter(bad.items())
    (source / "c.csv").write_text(header + "\n" + good + "\n")
    assert csv.import_csv_log(spark, str(source), log, aside).count() == 4


def test_places_borrow_from_the_nearest_forecast(spark, tmp_path):
    pick = random.Random(4)
    cluster = [(f"Town {i}", 47 + pick.random(), 15 + pick.random()) for i in range(150)]
    spread = [(f"Far {i}", pick.uniform(-90, 90), pick.uniform(-180, 180)) for i in range(150)]
    odd = [("North Pole", 90.0, 0.0), ("South Pole", -90.0, 77.0), ("West of the line", 10.0, 179.99), ("East of the line", 10.0, -179.99)]
    twins = [("Twin b", 10.0, -179.99), ("Twin a", 10.0, -179.99)]
    places = cluster + spread + odd + twins
    made = [(name, EVE, EVE + DAY, float(i), None, None) for i, (name, *_) in enumerate(places) if i % 7 == 0 or name.startswith("Twin")]
    made += [("Town 0", EVE - DAY, EVE + DAY, 55.0, None, None), ("Unregistered", EVE, EVE + DAY, 1.0, None, None), ("Town 1", EVE, EVE, 1.0, None, None)]
    tables = {"locations": spark.createDataFrame(places, LOCATIONS_SCHEMA), "forecasts": ledger(spark, made)}
    for name in TABLES:
        tables.get(name, observations(spark, [obs(D0)])).toPandas().to_parquet(tmp_path / f"{name}.parquet")
    found = forecast_all_places(tables["locations"], tables["forecasts"], EVE)
    assert_same(found, str(tmp_path), FORECAST_ALL_PLACES_SQL)
    nearest = {r.location: r.source for r in found.collect()}
    assert nearest["West of the line"] == nearest["East of the line"] == "Twin a" and nearest["Town 0"] == "Town 0"
    lonely = forecast_all_places(tables["locations"], tables["forecasts"].where("location = 'Far 4'"), EVE).collect()
    assert len(lonely) == len(places) and {r.source for r in lonely} == {"Far 4"}
    nothing = forecast_all_places(tables["locations"], tables["forecasts"].limit(0), EVE).collect()
    assert len(nothing) == len(places) and {(r.source, r.predicted_temp_c, r.distance_km) for r in nothing} == {(None, None, None)}
