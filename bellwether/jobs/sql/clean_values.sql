SELECT series_id, captured_ts, obs_index, observation_date, value,
       CASE WHEN coalesce(value_text, '') IN ('', '.') THEN 'missing' WHEN value IS NULL THEN 'not_numeric'
            WHEN observation_date IS NULL THEN 'bad_date' ELSE 'ok' END AS status
FROM ${checked_feed}
