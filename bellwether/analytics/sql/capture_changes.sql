WITH readings AS ${feed_readings}, captures AS (
    SELECT *, lag(captured_ts) OVER (PARTITION BY series_id ORDER BY captured_ts) AS previous_ts
    FROM (SELECT DISTINCT series_id, captured_ts FROM raw_observations)
), earlier AS (
    SELECT c.series_id, c.captured_ts, r.observation_date, r.value AS old_value
    FROM captures c JOIN readings r ON r.series_id = c.series_id AND r.captured_ts = c.previous_ts
), compared AS (
    SELECT * FROM readings FULL JOIN earlier USING (series_id, captured_ts, observation_date)
)
SELECT series_id, captured_ts, previous_ts,
       count(value) FILTER (old_value IS NULL) AS added, count(*) FILTER (value <> old_value) AS changed,
       count(*) FILTER (value = old_value) AS unchanged, count(old_value) FILTER (value IS NULL) AS dropped
FROM captures LEFT JOIN compared USING (series_id, captured_ts)
GROUP BY ALL
