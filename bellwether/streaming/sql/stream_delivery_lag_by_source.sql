WITH windowed AS (
    SELECT *, (epoch_us(landed_ts) - epoch_us(captured_ts)) / 1000000 AS delay, unnest([0, 1, 2, 3, 4, 5, 6]) AS back
    FROM raw_observations
)
SELECT coalesce(source, 'UNKNOWN') AS source,
       timezone('UTC', date_trunc('day', timezone('UTC', landed_ts)) - to_days(back)) AS window_start,
       count(*) AS n_rows, count(*) FILTER (delay > 3600) AS late_rows, max(delay) AS max_lag_seconds
FROM windowed LEFT JOIN ${series_sources} USING (series_id)
GROUP BY 1, 2
