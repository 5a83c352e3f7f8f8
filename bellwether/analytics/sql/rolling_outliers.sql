WITH baselines AS (
    SELECT *, list(value) OVER (w ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING) AS before
    FROM fact_observations
    WHERE value IS NOT NULL
    WINDOW w AS (PARTITION BY series_id ORDER BY observation_date)
)
SELECT series_id, observation_date, value, quality_flag, list_avg(before) AS baseline_mean,
       list_stddev_samp(before) AS baseline_stddev, (value - baseline_mean) / baseline_stddev AS z_score
FROM baselines
WHERE len(before) = 12 AND list_min(before) < list_max(before) AND round(abs(z_score), 6) > 5
