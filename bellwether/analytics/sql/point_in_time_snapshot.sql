WITH cut_offs AS (
    SELECT timezone('UTC', CAST(unnest(['2025-08-01', '2025-10-01', '2025-12-01']) AS TIMESTAMP)) AS as_of_ts
)
SELECT as_of_ts, series_id, observation_date, value, captured_ts
FROM ${usable_feed} JOIN cut_offs ON landed_ts < as_of_ts
WINDOW newest_first AS (PARTITION BY as_of_ts, series_id, observation_date ORDER BY captured_ts DESC, obs_index DESC)
QUALIFY row_number() OVER newest_first = 1
