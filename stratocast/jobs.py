"""Runnable jobs over a folder of tables: ``<tables_dir>/<name>.parquet``.

Each job takes ``(spark, tables_dir)`` and returns a DataFrame, reading the
tables ``locations``, ``observations``, ``payloads`` and ``forecasts`` with
their declared schemas. Jobs that write (logs, ledgers, stream state) use a
fresh folder under the session's shared checkpoint folder. ``as_of`` and date
ranges default to the end of the tables' period and can be passed explicitly.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratocast.operators import baseline, features, forest, ledger, payloads, places, series, trends
from stratocast.operators.forest import forest_forecasts, persistence_forecasts
from stratocast.plans import cycles, upkeep
from stratocast.schemas import BASE_FEATURE_COLUMNS
from stratocast.sources import ledger_store
from stratocast.sources.log import read_log
from stratocast.sources.storage import work_dir
from stratocast.sources.tables import read_table, stream_table

AS_OF = dt.date(2025, 12, 31)
REPLAY_START = dt.date(2025, 12, 1)
REPLAY_END = dt.date(2025, 12, 31)


def _obs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "observations")


def _daily(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    obs = _obs(spark, tables_dir)
    if as_of is not None:
        obs = cycles.up_to(obs, as_of)
    return series.first_reading_per_day(obs)


def _ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "forecasts")


def _payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "payloads")


# --- daily series and features -------------------------------------------------


def first_reading_per_day(spark, tables_dir):
    """One log row per location and day: the day's earliest run."""
    return _daily(spark, tables_dir)


def dropped_repeat_readings(spark, tables_dir):
    """Log rows the daily reduction discards (later runs and extra copies), for auditing."""
    return series.dropped_repeat_readings(_obs(spark, tables_dir))


def temperature_lags(spark, tables_dir):
    """Temperatures 1, 2, 3, 5 and 7 daily rows back per location."""
    return features.temperature_lags(_daily(spark, tables_dir))


def rolling_means(spark, tables_dir):
    """Means of the previous 3 and 7 daily temperatures, null unless the window is full."""
    return features.rolling_means(_daily(spark, tables_dir))


def rolling_stddev(spark, tables_dir):
    """Sample standard deviation of the previous 7 daily temperatures, null unless full."""
    return features.rolling_stddev(_daily(spark, tables_dir))


def next_reading_target(spark, tables_dir):
    """The next daily row's temperature: what the model learns to forecast."""
    return features.next_reading_target(_daily(spark, tables_dir))


def seasonal_encoding(spark, tables_dir):
    """Day of year of every logged date, with its sine and cosine."""
    return features.seasonal_encoding(_obs(spark, tables_dir).select("date").distinct())


def condition_vocabulary(spark, tables_dir):
    """Each location's sorted condition texts, which name its indicator columns."""
    return features.condition_vocabulary(_daily(spark, tables_dir))


def condition_transitions(spark, tables_dir):
    """Per location, counts of each condition followed by each other on the next daily row."""
    return features.condition_transitions(_daily(spark, tables_dir))


def one_hot_conditions(spark, tables_dir):
    """One 0/1 indicator per daily row and condition of the location's vocabulary."""
    return features.one_hot_conditions(_daily(spark, tables_dir))


def feature_table(spark, tables_dir):
    """The 17 base features and the next-day target of every daily row."""
    return features.feature_table(_daily(spark, tables_dir))


def training_rows(spark, tables_dir):
    """Daily rows with every base feature and the target present."""
    return features.training_rows(features.feature_table(_daily(spark, tables_dir)))


def latest_feature_row(spark, tables_dir):
    """Each location's last daily row with its features and whether they are complete."""
    return features.latest_feature_row(features.feature_table(_daily(spark, tables_dir)))


def todays_model_inputs(spark, tables_dir, as_of=AS_OF):
    """Each location's model inputs on its latest logged day up to ``as_of``."""
    latest = features.latest_feature_row(features.feature_table(_daily(spark, tables_dir, as_of)))
    return latest.select("location", "date", *BASE_FEATURE_COLUMNS)


def eligibility_timeline(spark, tables_dir):
    """Per location, the first day each forecast gate would pass."""
    return features.eligibility_timeline(_daily(spark, tables_dir))


def forecast_eligibility(spark, tables_dir, as_of=AS_OF):
    """Per location, whether a forecast can be made as of ``as_of``, else the first failing gate."""
    return features.forecast_eligibility(features.with_features(_daily(spark, tables_dir, as_of)))


def _eligible_features(spark, tables_dir, as_of):
    """Feature rows of every location that passes the forecast gates."""
    daily = _daily(spark, tables_dir, as_of)
    return features.with_gates(features.with_features(cycles.spread_locations(daily, log=_obs(spark, tables_dir)))).where(F.col("status") == "eligible")


def forest_forecast(spark, tables_dir, as_of=AS_OF):
    """Unrounded forest forecasts for every eligible location, made on ``as_of`` for the next day."""
    forecasts = forest_forecasts(_eligible_features(spark, tables_dir, as_of))
    as_of_col = F.lit(cycles.as_date(as_of))
    return forecasts.select(
        "location", as_of_col.alias("predicted_on"), F.date_add(as_of_col, 1).alias("target_date"), "predicted_temp_c"
    )


def forest_feature_importance(spark, tables_dir, as_of=AS_OF):
    """Per eligible location, how much each model input contributes to the forest behind its forecast."""
    return forest.forest_feature_importance(_eligible_features(spark, tables_dir, as_of))


def forecast_spread(spark, tables_dir, start=REPLAY_START, end=REPLAY_END):
    """Per location and day, how far the trees behind the day's forecast disagree."""
    daily = cycles.spread_locations(_daily(spark, tables_dir, end), log=_obs(spark, tables_dir))
    return forest.forecast_spread(features.with_features(daily), cycles.as_date(start), cycles.as_date(end))


def forecast_skips(spark, tables_dir, start=REPLAY_START, end=REPLAY_END):
    """Each location and day of a range without a forecast, and the first gate it fails."""
    return features.forecast_skips(_daily(spark, tables_dir, end), cycles.as_date(start), cycles.as_date(end))


def history_length_test(spark, tables_dir, start=REPLAY_START, end=REPLAY_END):
    """Per location, the forecast error on held-out days after learning from long and short histories."""
    daily = cycles.spread_locations(_daily(spark, tables_dir, end), log=_obs(spark, tables_dir))
    return forest.history_length_test(features.with_features(daily), cycles.as_date(start), cycles.as_date(end))


# --- history audits -------------------------------------------------------------


def location_history_summary(spark, tables_dir):
    """Per location: first and last day, span, runs, logged, multi-run and missing days."""
    return series.location_history_summary(_obs(spark, tables_dir))


def stale_locations(spark, tables_dir, as_of=AS_OF):
    """Locations whose latest reading is older than ``as_of``, and by how many days."""
    return series.stale_locations(_obs(spark, tables_dir), cycles.as_date(as_of))


def location_gap_report(spark, tables_dir):
    """Stretches of more than a week without a logged day, per location."""
    return series.location_gap_report(_obs(spark, tables_dir))


def registry_coverage(spark, tables_dir):
    """Places registered but never logged, and places logged but no longer registered."""
    return series.registry_coverage(read_table(spark, tables_dir, "locations"), _obs(spark, tables_dir))


def ordered_series(spark, tables_dir):
    """Each location's raw temperatures numbered in time order."""
    return series.ordered_series(_obs(spark, tables_dir))


# --- trends ---------------------------------------------------------------------


def span_resolution(spark, tables_dir):
    """The log's date span and the trend resolution it implies."""
    return trends.span_resolution(_obs(spark, tables_dir))


def forecast_span_resolution(spark, tables_dir):
    """The span of scored target dates and the resolution of the forecast trend."""
    return trends.span_resolution(ledger.scored_forecasts(_ledger(spark, tables_dir)), "target_date")


def weekly_means(spark, tables_dir):
    """Mean raw temperature per location and Monday-to-Sunday week, labelled by Sunday."""
    return trends.weekly_means(_obs(spark, tables_dir))


def monthly_means(spark, tables_dir):
    """Mean raw temperature per location and calendar month, labelled by its first day."""
    return trends.monthly_means(_obs(spark, tables_dir))


def monthly_error_trend(spark, tables_dir):
    """Mean absolute error per location and month of target date."""
    return trends.monthly_error_trend(_ledger(spark, tables_dir))


def temperature_trend(spark, tables_dir):
    """The temperature trend table at the resolution the log's span implies."""
    return trends.temperature_trend(_obs(spark, tables_dir))


def forecast_vs_actual_trend(spark, tables_dir):
    """Predicted and actual series of scored forecasts at the resolution of their span."""
    return trends.forecast_vs_actual_trend(_ledger(spark, tables_dir))


# --- ledger ---------------------------------------------------------------------


def pending_forecasts(spark, tables_dir):
    """Ledger rows still waiting for an actual temperature."""
    return ledger.pending_forecasts(_ledger(spark, tables_dir))


def scored_forecasts(spark, tables_dir):
    """Ledger rows that have an actual temperature."""
    return ledger.scored_forecasts(_ledger(spark, tables_dir))


def score_forecasts(spark, tables_dir):
    """The ledger with pending rows scored against the daily series."""
    return ledger.score_from_log(_ledger(spark, tables_dir), _obs(spark, tables_dir))


def locations_due(spark, tables_dir, as_of=AS_OF):
    """Logged locations without a forecast for the day after ``as_of``."""
    return ledger.locations_due(_obs(spark, tables_dir), _ledger(spark, tables_dir), cycles.as_date(as_of))


def new_forecast_rows(spark, tables_dir, as_of=AS_OF):
    """Persistence-valued new rows for due, eligible locations."""
    daily = _daily(spark, tables_dir, as_of)
    candidates = cycles.forecast_candidates(daily, _ledger(spark, tables_dir), cycles.as_date(as_of))
    return ledger.new_forecast_rows(persistence_forecasts(candidates), cycles.as_date(as_of))


def extend_ledger(spark, tables_dir, as_of=AS_OF):
    """The ledger plus the day's persistence-valued new rows."""
    return ledger.extend_ledger(_ledger(spark, tables_dir), new_forecast_rows(spark, tables_dir, as_of))


def absolute_error(spark, tables_dir):
    """Absolute error, recomputed to hundredths, of every row with both values."""
    return ledger.absolute_error(_ledger(spark, tables_dir))


def mae_by_location(spark, tables_dir):
    """Mean absolute error and count of scored rows per location."""
    return ledger.mae_by_location(_ledger(spark, tables_dir))


def mae_overall(spark, tables_dir):
    """One pooled mean absolute error over scored rows."""
    return ledger.mae_overall(_ledger(spark, tables_dir))


def accuracy_after_scoring(spark, tables_dir):
    """Per-location mean absolute error after scoring the ledger against the log."""
    return ledger.mae_by_location(score_forecasts(spark, tables_dir))


def forecast_error_by_condition(spark, tables_dir):
    """Mean absolute error by the condition logged on the target day."""
    return ledger.forecast_error_by_condition(_ledger(spark, tables_dir), _daily(spark, tables_dir))


def forecast_bias_by_location(spark, tables_dir):
    """Mean signed forecast error and its spread per location."""
    return ledger.forecast_bias_by_location(_ledger(spark, tables_dir))


def ledger_duplicate_keys(spark, tables_dir):
    """Forecast keys held by more than one ledger row."""
    return ledger.ledger_duplicate_keys(_ledger(spark, tables_dir))


def recheck_accuracy(spark, tables_dir):
    """Per location, stored forecast accuracy against what today's log would give."""
    return ledger.recheck_accuracy(_ledger(spark, tables_dir), _daily(spark, tables_dir))


def forecast_all_places(spark, tables_dir, as_of=AS_OF):
    """Tomorrow's forecast for every registered place, borrowed from the nearest one where it has none."""
    return places.forecast_all_places(read_table(spark, tables_dir, "locations"), _ledger(spark, tables_dir), cycles.as_date(as_of))


def repair_ledger(spark, tables_dir, store: str | None = None):
    """The ledger saved with one row per forecast and fresh errors; surplus rows are set aside."""
    return upkeep.repair_ledger(_ledger(spark, tables_dir), store or work_dir(spark, "repair_ledger"))


def retire_locations(spark, tables_dir, out_dir: str | None = None):
    """Log and ledger rows of unregistered places moved to an archive; returns what each place had."""
    locations = read_table(spark, tables_dir, "locations")
    out = out_dir or work_dir(spark, "retire_locations")
    return upkeep.retire_locations(locations, _obs(spark, tables_dir), _ledger(spark, tables_dir), out)


def persistence_mae(spark, tables_dir):
    """Per location, the error of forecasting tomorrow as today's first reading."""
    return baseline.persistence_mae(_daily(spark, tables_dir))


def skill_vs_persistence(spark, tables_dir):
    """Model error against persistence error on the same target days, per location."""
    return baseline.skill_vs_persistence(_ledger(spark, tables_dir), _daily(spark, tables_dir))


# --- payloads -------------------------------------------------------------------


def dedupe_payloads(spark, tables_dir):
    """Landed payloads with re-delivered copies dropped."""
    return payloads.dedupe_payloads(_payloads(spark, tables_dir))


def flatten_payloads(spark, tables_dir):
    """Accepted payloads as log rows, one per landed row."""
    return payloads.flatten_payloads(_payloads(spark, tables_dir))


def reject_bad_payloads(spark, tables_dir):
    """Rejected payloads with the first rule each fails."""
    return payloads.reject_bad_payloads(_payloads(spark, tables_dir))


def reject_reason_counts(spark, tables_dir):
    """Rejected payload ids per location and reason."""
    return payloads.reject_reason_counts(_payloads(spark, tables_dir))


def latest_reading_per_location(spark, tables_dir):
    """Each location's most recently fetched accepted reading."""
    return payloads.latest_reading_per_location(_payloads(spark, tables_dir))


def decode_conditions(spark, tables_dir):
    """Weather code and description of every parseable payload carrying one."""
    return payloads.decode_payload_conditions(_payloads(spark, tables_dir))


def daily_extremes(spark, tables_dir):
    """The current local day's minimum and maximum from each payload's daily arrays."""
    return payloads.daily_extremes(_payloads(spark, tables_dir))


def stamp_utc(spark, tables_dir):
    """UTC date and time of day of every fetch."""
    return payloads.stamp_utc(_payloads(spark, tables_dir))


def daily_series_from_payloads(spark, tables_dir):
    """The one-reading-per-day series built straight from accepted payloads."""
    return payloads.daily_series_from_payloads(_payloads(spark, tables_dir))


def provider_forecast_error(spark, tables_dir):
    """How far the provider's own daily extremes miss, per location and days ahead."""
    return payloads.provider_forecast_error(_payloads(spark, tables_dir))


# --- cycles ---------------------------------------------------------------------


def ingest_cycle(spark, tables_dir, out_dir: str | None = None):
    """Ingest every landed payload into a new log; returns the appended rows."""
    out = out_dir or work_dir(spark, "ingest_cycle")
    return cycles.ingest_cycle(_payloads(spark, tables_dir), f"{out}/log", f"{out}/rejects")


def forecast_cycle(spark, tables_dir, as_of=AS_OF, store: str | None = None):
    """One forest forecast run over the tables' log; returns the saved ledger.

    The run starts from the newest ledger in ``store``, or from the tables' ledger in a new store.
    """
    store = store or work_dir(spark, "forecast_cycle")
    current = cycles.current_ledger(spark, store, _ledger(spark, tables_dir))
    return cycles.forecast_cycle(_obs(spark, tables_dir), current, cycles.as_date(as_of), store).ledger


def persistence_forecast_cycle(spark, tables_dir, as_of=AS_OF, store: str | None = None):
    """One forecast run with persistence in place of the forest; returns the saved ledger."""
    store = store or work_dir(spark, "persistence_forecast_cycle")
    current = cycles.current_ledger(spark, store, _ledger(spark, tables_dir))
    return cycles.persistence_forecast_cycle(_obs(spark, tables_dir), current, cycles.as_date(as_of), store).ledger


def backfill_persistence_ledger(spark, tables_dir, start=REPLAY_START, end=REPLAY_END, store: str | None = None):
    """Persistence forecast runs for every day of a range; returns the final ledger."""
    store = store or work_dir(spark, "backfill_persistence_ledger")
    return cycles.replay_cycles(_obs(spark, tables_dir), _ledger(spark, tables_dir), start, end, store, persistence_forecasts)


def replay_forecast_cycles(spark, tables_dir, start=REPLAY_START, end=REPLAY_END, store: str | None = None):
    """Forest forecast runs for every day of a range; returns the final ledger."""
    store = store or work_dir(spark, "replay_forecast_cycles")
    return cycles.replay_cycles(_obs(spark, tables_dir), _ledger(spark, tables_dir), start, end, store, forest_forecasts)


def daily_cycle(spark, tables_dir, as_of=AS_OF, out_dir: str | None = None):
    """Ingest landed payloads, forecast on the extended log, then rebuild both trend tables.

    Run it every day with the same ``out_dir``: the log and the ledger in it grow, and each run
    writes its trend tables to a new folder under ``trends``. Returns the temperature trend.
    """
    out = out_dir or work_dir(spark, "daily_cycle")

    def log():
        return _obs(spark, tables_dir).unionByName(read_log(spark, f"{out}/ingested"))

    cycles.ingest_cycle(_payloads(spark, tables_dir), f"{out}/ingested", f"{out}/rejects", existing_log=log())
    current = cycles.current_ledger(spark, f"{out}/ledger", _ledger(spark, tables_dir))
    result = cycles.forecast_cycle(log(), current, cycles.as_date(as_of), f"{out}/ledger")
    temperature, forecast = cycles.trend_tables(log(), result.ledger)
    trends_dir = f"{out}/trends/{cycles.as_date(as_of)}-{uuid.uuid4().hex[:12]}"
    forecast.write.parquet(f"{trends_dir}/forecast")
    temperature.write.parquet(f"{trends_dir}/temperature")
    return spark.read.parquet(f"{trends_dir}/temperature")


def run_daily_cycles(spark, tables_dir, start=REPLAY_START, end=REPLAY_END, out_dir: str | None = None):
    """The daily job run for each day of a range from landed payloads alone; returns what each run did."""
    return cycles.run_daily_cycles(_payloads(spark, tables_dir), start, end, out_dir or work_dir(spark, "run_daily_cycles"))


def recover_missing_days(spark, tables_dir, out_dir: str | None = None):
    """Days missing from the log filled from landed payloads, with the forecasts each one scored."""
    out = out_dir or work_dir(spark, "recover_missing_days")
    log = _obs(spark, tables_dir).unionByName(read_log(spark, f"{out}/log"))
    current = cycles.current_ledger(spark, f"{out}/ledger", _ledger(spark, tables_dir))
    return cycles.recover_missing_days(_payloads(spark, tables_dir), log, current, f"{out}/log", f"{out}/ledger")


# --- streams --------------------------------------------------------------------
# Each reads its table as a file stream, drains it into a fresh work folder and
# returns the maintained result.


def _stream_dirs(spark, name: str) -> tuple[str, str]:
    root = work_dir(spark, name)
    return root, f"{root}/_checkpoint"


def stream_ingest(spark, tables_dir, files_per_batch: int = 64):
    """Landed payloads streamed into the landed log; returns the rows appended."""
    from stratocast.streaming.ingest import read_landed, stream_ingest as run

    root, checkpoint = _stream_dirs(spark, "stream_ingest")
    run(stream_table(spark, tables_dir, "payloads", files_per_batch), f"{root}/landed", f"{root}/rejects", checkpoint)
    return read_landed(spark, f"{root}/landed")


def stream_reject_counts(spark, tables_dir):
    """Running reject counts kept by a stream; returns the final counts."""
    from stratocast.streaming.ingest import read_reject_counts, stream_reject_counts as run

    root, checkpoint = _stream_dirs(spark, "stream_reject_counts")
    run(stream_table(spark, tables_dir, "payloads"), f"{root}/rejects", checkpoint)
    return read_reject_counts(spark, f"{root}/rejects")


def stream_latest_reading(spark, tables_dir):
    """Latest accepted reading per location kept by a stream."""
    from stratocast.streaming.ingest import read_latest_reading, stream_latest_reading as run

    root, checkpoint = _stream_dirs(spark, "stream_latest_reading")
    run(stream_table(spark, tables_dir, "payloads"), f"{root}/latest", checkpoint)
    return read_latest_reading(spark, f"{root}/latest")


def stream_daily_series(spark, tables_dir):
    """The daily series kept by a stream of log rows."""
    from stratocast.streaming.series import read_daily_series, stream_daily_series as run

    root, checkpoint = _stream_dirs(spark, "stream_daily_series")
    run(stream_table(spark, tables_dir, "observations"), f"{root}/candidates", checkpoint)
    return read_daily_series(spark, f"{root}/candidates")


def stream_weekly_means(spark, tables_dir):
    """Weekly means kept by a stream of log rows."""
    from stratocast.streaming.series import read_weekly_means, stream_weekly_means as run

    root, checkpoint = _stream_dirs(spark, "stream_weekly_means")
    run(stream_table(spark, tables_dir, "observations"), f"{root}/weeks", checkpoint)
    return read_weekly_means(spark, f"{root}/weeks")


def stream_score_forecasts(spark, tables_dir):
    """The starting ledger kept scored by a stream of log rows."""
    from stratocast.streaming.ledger import stream_score_forecasts as run

    root, checkpoint = _stream_dirs(spark, "stream_score_forecasts")
    run(stream_table(spark, tables_dir, "observations"), _ledger(spark, tables_dir), f"{root}/ledger", f"{root}/candidates", checkpoint)
    return ledger_store.read_ledger(spark, f"{root}/ledger")


def stream_forecast_cycle(spark, tables_dir, as_of=AS_OF):
    """The forest forecast cycle kept current by a stream of log rows."""
    from stratocast.streaming.ledger import stream_forecast_cycle as run

    root, checkpoint = _stream_dirs(spark, "stream_forecast_cycle")
    run(stream_table(spark, tables_dir, "observations"), _ledger(spark, tables_dir), as_of, f"{root}/ledger", f"{root}/candidates", checkpoint)
    return ledger_store.read_ledger(spark, f"{root}/ledger")


def stream_persistence_cycle(spark, tables_dir, as_of=AS_OF):
    """The persistence forecast cycle kept current by a stream of log rows."""
    from stratocast.streaming.ledger import stream_persistence_cycle as run

    root, checkpoint = _stream_dirs(spark, "stream_persistence_cycle")
    run(stream_table(spark, tables_dir, "observations"), _ledger(spark, tables_dir), as_of, f"{root}/ledger", f"{root}/candidates", checkpoint)
    return ledger_store.read_ledger(spark, f"{root}/ledger")
