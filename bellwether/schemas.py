"""Explicit schemas for the input tables. Schema inference is never used."""

FACT_KEY = ("series_id", "observation_date")
CAPTURE_KEY = ("series_id", "captured_ts")

OBSERVATION_LIST = "array<struct<date: string, value: string>>"

INPUT_SCHEMAS = {
    "series_catalog": "series_id string, series_name string",
    "fetch_responses": (
        "request_id bigint, run_ts timestamp, series_id string, http_status int, error_text string, body string"
    ),
    "landing_files": "object_key string, landed_ts timestamp, body string",
    "raw_observations": (
        "series_id string, captured_ts timestamp, obs_index int, date_text string, value_text string, "
        "landed_ts timestamp"
    ),
    "fact_observations": (
        "series_id string, observation_date date, value double, captured_date date, captured_ts timestamp, "
        "is_revised boolean, quality_flag string"
    ),
    "dim_series": "series_id string, series_name string, frequency string, units string, source string",
    "quality_run_log": (
        "run_date date, run_ts timestamp, series_id string, total_records int, passed_records int, "
        "failed_records int, quality_score double, status string"
    ),
    "downturn_labels": "series_id string, start_date date, end_date date",
    "flag_reviews": (
        "review_id bigint, series_id string, observation_date date, quality_flag string, reviewed_ts timestamp"
    ),
}
