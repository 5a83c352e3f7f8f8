SELECT 'stored' AS origin, series_id, observation_date, value, captured_ts
FROM fact_observations WHERE value IS NOT NULL
UNION ALL
SELECT 'feed', series_id, observation_date, value, captured_ts FROM ${usable_feed}
