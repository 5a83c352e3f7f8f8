SELECT object_key, series_id, series_name, run_date AS captured_date, run_ts AS captured_ts,
       CAST(len(observations) AS INT) AS record_count, observations
FROM ${judged_responses} LEFT JOIN series_catalog USING (series_id)
WHERE succeeded
QUALIFY row_number() OVER (PARTITION BY series_id, run_date ORDER BY run_ts DESC, request_id DESC) = 1
