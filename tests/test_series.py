import datetime as dt

from stratocast.operators import series
from tests.rows import D0, obs, observations


def test_doubled_day_keeps_earliest_run_in_any_row_order(spark):
    rows = [obs(D0, "18:00:00", t=10.0), obs(D0, "06:00:00", t=4.0)]
    for ordered in (rows, rows[::-1]):
        daily = series.first_reading_per_day(observations(spark, ordered)).collect()
        assert [(r.time_utc, r.temperature_c) for r in daily] == [("06:00:00", 4.0)]


def test_equal_times_break_ties_by_remaining_columns_nulls_first(spark):
    rows = [obs(D0, "06:00:00", t=5.0), obs(D0, "06:00:00", t=None), obs(D0, "06:00:00", t=3.0)]
    daily = series.first_reading_per_day(observations(spark, rows)).collect()
    assert len(daily) == 1 and daily[0].temperature_c is None


def test_kept_row_with_nulls_wins_over_later_complete_row(spark):
    rows = [obs(D0, "01:00:00", t=2.0, humidity_pct=None), obs(D0, "02:00:00", t=9.0)]
    daily = series.first_reading_per_day(observations(spark, rows)).collect()
    assert daily[0].humidity_pct is None and daily[0].temperature_c == 2.0


def test_locations_compare_exactly(spark):
    rows = [obs(D0, location="Zürich, Ost"), obs(D0, location="Zurich, Ost"), obs(D0, location="zürich, Ost")]
    assert series.first_reading_per_day(observations(spark, rows)).count() == 3


def test_dropped_rows_and_daily_series_give_back_the_input(spark):
    rows = [obs(D0, "06:00:00"), obs(D0, "06:00:00"), obs(D0, "09:00:00", t=3.0), obs(D0 + dt.timedelta(days=1))]
    df = observations(spark, rows)
    dropped = series.dropped_repeat_readings(df)
    assert dropped.count() == 2
    assert dropped.unionByName(series.first_reading_per_day(df)).exceptAll(df).count() == 0


def test_ordered_series_numbers_repeats_consecutively(spark):
    rows = [obs(D0 + dt.timedelta(days=1), "01:00:00"), obs(D0, "05:00:00"), obs(D0, "05:00:00"), obs(D0, "02:00:00", t=1.0)]
    out = series.ordered_series(observations(spark, rows)).orderBy("seq").collect()
    assert [r.seq for r in out] == [1, 2, 3, 4]
    assert [(r.date, r.time_utc) for r in out] == [(D0, "02:00:00"), (D0, "05:00:00"), (D0, "05:00:00"), (D0 + dt.timedelta(days=1), "01:00:00")]


def test_history_summary_counts_runs_days_and_gaps(spark):
    days = [D0, D0, D0 + dt.timedelta(days=1), D0 + dt.timedelta(days=4)]
    rows = [obs(d, f"0{i}:00:00") for i, d in enumerate(days)]
    r = series.location_history_summary(observations(spark, rows)).collect()[0]
    assert (r.span_days, r.readings, r.days, r.multi_run_days, r.missing_days) == (4, 4, 3, 1, 2)


def test_stale_locations_report_days_behind(spark):
    as_of = dt.date(2024, 1, 10)
    rows = [obs(dt.date(2024, 1, 5), location="Old, Place"), obs(as_of, location="Fresh, Place"), obs(dt.date(2024, 1, 20), location="Old, Place")]
    out = {r.location: r.days_behind for r in series.stale_locations(observations(spark, rows), as_of).collect()}
    assert out == {"Old, Place": 5}


def test_registry_coverage_both_directions(spark):
    locations = spark.createDataFrame([("Kept, A", 1.0, 2.0), ("Never, B", 3.0, 4.0)], "location string, latitude double, longitude double")
    rows = [obs(D0, location="Kept, A"), obs(D0, location="Gone, C"), obs(D0 + dt.timedelta(days=2), location="Gone, C")]
    out = {r.location: (r.status, r.readings, r.last_date) for r in series.registry_coverage(locations, observations(spark, rows)).collect()}
    assert out == {"Never, B": ("never_logged", 0, None), "Gone, C": ("not_registered", 2, D0 + dt.timedelta(days=2))}


def test_daily_reduction_combines_map_side_before_one_shuffle(spark):
    plan = series.first_reading_per_day(observations(spark, [obs(D0)]))._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan
    assert plan.count("Exchange") == 1


def test_gap_report_lists_only_long_gaps(spark):
    # Days 2-8 are 7 missing days (not more than a week); days 11-18 are 8.
    days = [0, 1, 9, 10, 19, 19]
    rows = [obs(D0 + dt.timedelta(days=d), f"0{i}:00:00") for i, d in enumerate(days)]
    out = [(r.gap_start, r.gap_end, r.missing_days) for r in series.location_gap_report(observations(spark, rows)).collect()]
    assert out == [(D0 + dt.timedelta(days=11), D0 + dt.timedelta(days=18), 8)]
