WITH changes AS ${month_changes}, spreads AS (
    SELECT series_id, stddev_samp(change) AS spread
    FROM changes
    GROUP BY ALL
    HAVING count(*) >= 24 AND min(change) < max(change)
), means AS (
    SELECT coalesce(source, 'UNKNOWN') AS source, month_start, count(*) AS n_series, avg(change / spread) AS mean_change
    FROM changes JOIN spreads USING (series_id) LEFT JOIN ${series_sources} USING (series_id)
    GROUP BY 1, 2
)
SELECT *, 100 + sum(mean_change) OVER (PARTITION BY source ORDER BY month_start) AS index_level FROM means
