WITH marked AS (
    SELECT *, value IS DISTINCT FROM lag(value) OVER in_turn AS opens
    FROM ${feed_readings}
    WINDOW in_turn AS (PARTITION BY series_id, observation_date ORDER BY captured_ts)
), numbered AS (
    SELECT *, CAST(count(*) FILTER (opens) OVER in_turn AS INT) AS version
    FROM marked
    WINDOW in_turn AS (PARTITION BY series_id, observation_date ORDER BY captured_ts)
)
SELECT series_id, observation_date, version, arg_min(value, captured_ts) AS value, min(captured_ts) AS valid_from,
       lead(min(captured_ts)) OVER (PARTITION BY series_id, observation_date ORDER BY version) AS valid_to,
       count(*) AS n_captures
FROM numbered
GROUP BY series_id, observation_date, version
