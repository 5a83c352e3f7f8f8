WITH newest AS (
    SELECT series_id, observation_date, value, captured_ts,
           lag(observation_date) OVER w AS previous_date, lag(value) OVER w AS previous_value,
           (value - previous_value) / nullif(previous_value, 0) * 100 AS change
    FROM ${current_readings}
    WINDOW w AS (PARTITION BY series_id ORDER BY observation_date)
    QUALIFY lead(value) OVER w IS NULL
)
SELECT * EXCLUDE (change), try_cast(round(try_cast(change AS DECIMAL(38, 9)), 2) AS DECIMAL(18, 2)) AS mom_change_pct
FROM newest
