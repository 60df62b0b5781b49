import datetime as dt

import pytest
from pyspark.sql import functions as F

from stratocast.sources import csv as csv_io
from stratocast.sources import ledger_store
from stratocast.sources.log import append_observations, read_log
from stratocast.sources.storage import work_dir
from tests.rows import D0, ledger, obs, observations


def test_history_csv_round_trip_keeps_awkward_names(spark):
    # Made-up place names for the test: quotes, apostrophes, non-ASCII letters, a line break, a long name.
    rows = [
        obs(D0, location='Quay "Old" Town, North'),
        obs(D0, location="O'Brien's Rest, Ærø"),
        obs(D0, location="Line\nBreak, Somewhere", t=None, conditions="Unknown"),
        obs(D0, location="Long " * 30 + ", Region"),
        obs(D0, location=" Lead, Trail "),
    ]
    rows = rows + rows[:1]
    folder = work_dir(spark, "test-csv")
    csv_io.write_csv(observations(spark, rows), folder, line_sep="\r\n")
    back = csv_io.scan_history_csv(spark, folder)
    assert sorted(back.collect()) == sorted(observations(spark, rows).collect())
    assert csv_io.scan_history_csv(spark, folder + "-absent").count() == 0


def test_ledger_csv_empty_fields_are_null(spark):
    rows = [("A, x", D0, D0 + dt.timedelta(days=1), 1.25, None, None), ("A, x", D0, D0, 1.0, 2.0, 1.0)]
    folder = work_dir(spark, "test-ledger-csv")
    csv_io.write_csv(ledger(spark, rows), folder)
    back = csv_io.scan_ledger_csv(spark, folder)
    assert sorted(back.collect()) == sorted(ledger(spark, rows).collect())
    assert csv_io.scan_ledger_csv(spark, folder + "-absent").schema == back.schema


def test_append_creates_and_never_rewrites(spark):
    log = work_dir(spark, "test-log") + "/log"
    assert read_log(spark, log).count() == 0
    first = observations(spark, [obs(D0), obs(D0)])
    append_observations(first, log)
    append_observations(first.limit(0), log)
    append_observations(observations(spark, [obs(D0 + dt.timedelta(days=1))]), log)
    back = read_log(spark, log)
    assert back.count() == 3 and back.columns == first.columns


def test_snapshot_save_reads_newest_complete_and_survives_failure(spark):
    store = work_dir(spark, "test-store")
    old = ledger(spark, [("A, x", D0, D0, 1.0, None, None)])
    ledger_store.save_ledger(old, store)
    current = ledger_store.read_ledger(spark, store)
    ledger_store.save_ledger(current.unionByName(ledger(spark, [("B, y", D0, D0, 2.0, None, None)])), store)
    assert ledger_store.read_ledger(spark, store).count() == 2

    bad = ledger_store.read_ledger(spark, store).withColumn("predicted_temp_c", F.assert_true(F.lit(False)).cast("double"))
    with pytest.raises(Exception):
        ledger_store.save_ledger(bad, store)
    assert ledger_store.read_ledger(spark, store).count() == 2
    assert ledger_store.latest_version(spark, store) == 2
    ledger_store.save_ledger(old, store)
    assert ledger_store.latest_version(spark, store) == 4
