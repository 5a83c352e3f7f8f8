WITH logged AS (
    SELECT series_id, run_date, bool_and(status = 'WARNING') AS is_bad, min(quality_score) AS score
    FROM quality_run_log
    GROUP BY ALL
), days AS (
    SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY run_date)
              - row_number() OVER (PARTITION BY series_id, is_bad ORDER BY run_date) AS streak,
           max(run_date) OVER (PARTITION BY series_id) AS last_day
    FROM logged
)
SELECT series_id, min(run_date) AS start_date, max(run_date) AS end_date, CAST(count(*) AS INT) AS bad_days,
       min(score) AS worst_score, max(run_date) = max(last_day) AS is_open
FROM days
WHERE is_bad
GROUP BY series_id, streak
HAVING count(*) >= 3
