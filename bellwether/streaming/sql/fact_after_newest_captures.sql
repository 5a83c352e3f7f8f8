-- The fact table after the landing stream, without `is_revised`, which depends on the order of arrival.
SELECT series_id, observation_date, value, captured_date, captured_ts,
       if(bool_or(object_key IS NULL) OVER k, max(quality_flag) OVER k, 'PASSED') AS quality_flag
FROM (SELECT * FROM fact_observations UNION ALL BY NAME SELECT * FROM ${landed_writes})
WINDOW k AS (PARTITION BY series_id, observation_date)
QUALIFY row_number() OVER (k ORDER BY captured_ts DESC, object_key DESC NULLS LAST, obs_index DESC) = 1
