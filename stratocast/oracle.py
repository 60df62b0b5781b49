"""DuckDB SQL stating what each query returns, gathered from the operator modules.

The SQL runs over views named after the tables (``observations``,
``payloads``, ``forecasts``, ``locations``) and is used only to cross-check
the Spark plans; default parameters (``as_of`` 2025-12-31) are written in.
"""

from stratocast.operators import baseline, features, ledger, payloads, places, series

QUERIES: dict[str, str] = {
    "first_reading_per_day": series.FIRST_READING_PER_DAY_SQL,
    "dropped_repeat_readings": series.DROPPED_REPEAT_READINGS_SQL,
    "ordered_series": series.ORDERED_SERIES_SQL,
    "location_history_summary": series.LOCATION_HISTORY_SUMMARY_SQL,
    "stale_locations": series.STALE_LOCATIONS_SQL,
    "registry_coverage": series.REGISTRY_COVERAGE_SQL,
    "location_gap_report": series.LOCATION_GAP_REPORT_SQL,
    "temperature_lags": features.TEMPERATURE_LAGS_SQL,
    "rolling_means": features.ROLLING_MEANS_SQL,
    "rolling_stddev": features.ROLLING_STDDEV_SQL,
    "next_reading_target": features.NEXT_READING_TARGET_SQL,
    "seasonal_encoding": features.SEASONAL_ENCODING_SQL,
    "condition_vocabulary": features.CONDITION_VOCABULARY_SQL,
    "one_hot_conditions": features.ONE_HOT_CONDITIONS_SQL,
    "condition_transitions": features.CONDITION_TRANSITIONS_SQL,
    "feature_table": features.FEATURE_TABLE_SQL,
    "training_rows": features.TRAINING_ROWS_SQL,
    "latest_feature_row": features.LATEST_FEATURE_ROW_SQL,
    "todays_model_inputs": features.TODAYS_MODEL_INPUTS_SQL,
    "forecast_eligibility": features.FORECAST_ELIGIBILITY_SQL,
    "eligibility_timeline": features.ELIGIBILITY_TIMELINE_SQL,
    "forecast_skips": features.FORECAST_SKIPS_SQL,
    "pending_forecasts": ledger.PENDING_FORECASTS_SQL,
    "scored_forecasts": ledger.SCORED_FORECASTS_SQL,
    "score_forecasts": ledger.SCORE_FORECASTS_SQL,
    "locations_due": ledger.LOCATIONS_DUE_SQL,
    "new_forecast_rows": ledger.NEW_FORECAST_ROWS_SQL,
    "extend_ledger": ledger.EXTEND_LEDGER_SQL,
    "persistence_forecast_cycle": ledger.PERSISTENCE_FORECAST_CYCLE_SQL,
    "absolute_error": ledger.ABSOLUTE_ERROR_SQL,
    "mae_by_location": ledger.MAE_BY_LOCATION_SQL,
    "mae_overall": ledger.MAE_OVERALL_SQL,
    "accuracy_after_scoring": ledger.ACCURACY_AFTER_SCORING_SQL,
    "ledger_duplicate_keys": ledger.LEDGER_DUPLICATE_KEYS_SQL,
    "forecast_error_by_condition": ledger.FORECAST_ERROR_BY_CONDITION_SQL,
    "forecast_bias_by_location": ledger.FORECAST_BIAS_BY_LOCATION_SQL,
    "recheck_accuracy": ledger.RECHECK_ACCURACY_SQL,
    "repair_ledger": ledger.REPAIR_LEDGER_SQL,
    "retire_locations": ledger.RETIRE_LOCATIONS_SQL,
    "forecast_all_places": places.FORECAST_ALL_PLACES_SQL,
    "persistence_mae": baseline.PERSISTENCE_MAE_SQL,
    "skill_vs_persistence": baseline.SKILL_VS_PERSISTENCE_SQL,
    "dedupe_payloads": payloads.DEDUPE_PAYLOADS_SQL,
    "flatten_payloads": payloads.FLATTEN_PAYLOADS_SQL,
    "ingest_cycle": payloads.INGEST_CYCLE_SQL,
    "reject_bad_payloads": payloads.REJECT_BAD_PAYLOADS_SQL,
    "reject_reason_counts": payloads.REJECT_REASON_COUNTS_SQL,
    "latest_reading_per_location": payloads.LATEST_READING_PER_LOCATION_SQL,
    "decode_conditions": payloads.DECODE_CONDITIONS_SQL,
    "daily_extremes": payloads.DAILY_EXTREMES_SQL,
    "stamp_utc": payloads.STAMP_UTC_SQL,
    "daily_series_from_payloads": payloads.DAILY_SERIES_FROM_PAYLOADS_SQL,
    "stream_ingest": payloads.INGEST_CYCLE_SQL,
    "stream_reject_counts": payloads.REJECT_REASON_COUNTS_SQL,
    "stream_latest_reading": payloads.LATEST_READING_PER_LOCATION_SQL,
    "stream_daily_series": series.FIRST_READING_PER_DAY_SQL,
    "stream_score_forecasts": ledger.SCORE_FORECASTS_SQL,
    "stream_persistence_cycle": ledger.PERSISTENCE_FORECAST_CYCLE_SQL,
    "scan_history_csv": "SELECT * FROM observations",
    "import_csv_log": "SELECT * FROM observations WHERE right(time_utc, 2) NOT IN ('07', '13', '21')",
    "scan_ledger_csv": "SELECT * FROM forecasts",
    "append_observations": "SELECT * FROM observations",
    "save_ledger": "SELECT * FROM forecasts",
}
