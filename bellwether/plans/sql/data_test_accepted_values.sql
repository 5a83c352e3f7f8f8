WITH cells AS (
    SELECT 'fact_observations' AS table_name, 'quality_flag' AS column_name, quality_flag AS value,
           ['PASSED', 'FAILED', 'REVIEW'] AS accepted
    FROM fact_observations
    UNION ALL
    SELECT 'dim_series', 'frequency', frequency, ['Daily', 'Weekly', 'Monthly', 'Quarterly', 'Annual'] FROM dim_series
    UNION ALL
    SELECT 'quality_run_log', 'status', status, ['PASSED', 'WARNING'] FROM quality_run_log
)
SELECT table_name, column_name, value, count(*) AS n_records,
       min(list_filter(accepted, lambda word: lower(word) = lower(trim(value, ' ')))[1]) AS probably_means
FROM cells
WHERE NOT list_contains(accepted, value)
GROUP BY ALL
