WITH steps AS (
    SELECT *, observation_date - lag(observation_date) OVER (PARTITION BY series_id ORDER BY observation_date) AS step
    FROM ${passed_rows}
), series AS (
    SELECT series_id, max(observation_date) AS last_date, list(step ORDER BY step) FILTER (step IS NOT NULL) AS sorted
    FROM steps
    GROUP BY ALL
)
SELECT series_id, last_date,
       CAST((SELECT max(captured_date) FROM fact_observations) - last_date AS INT) AS days_behind,
       CAST(sorted[(len(sorted) + 1) // 2] AS INT) AS usual_step_days,
       (SELECT max(captured_date) FROM fact_observations) - last_date > 3 * usual_step_days AS is_stale
FROM series
