SELECT series_id, observation_date, valid_from AS captured_ts, value AS transient_value,
       lead(value) OVER w AS settled_value, valid_to AS corrected_ts
FROM ${revision_history}
WINDOW w AS (PARTITION BY series_id, observation_date ORDER BY version)
QUALIFY n_captures = 1 AND lag(value) OVER w = settled_value
