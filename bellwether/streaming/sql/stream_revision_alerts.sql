SELECT series_id, observation_date, u.value AS new_value, f.value AS stored_value,
       min(u.captured_ts) AS first_captured_ts
FROM ${usable_feed} u JOIN fact_observations f USING (series_id, observation_date)
WHERE u.captured_ts > f.captured_ts AND abs(u.value - f.value) > 0.01 * abs(f.value)
GROUP BY ALL
