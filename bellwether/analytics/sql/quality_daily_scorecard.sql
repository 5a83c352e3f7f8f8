WITH kept AS (
    SELECT * FROM quality_run_log
    QUALIFY 1 = row_number() OVER (
        PARTITION BY run_date, series_id ORDER BY run_ts DESC, passed_records DESC, total_records DESC, status)
), calendar AS (
    SELECT CAST(unnest(generate_series(min(run_date), max(run_date), INTERVAL 1 DAY)) AS DATE) AS run_date FROM kept
), days AS (
    SELECT run_date, count(series_id) AS series_loaded, count(*) FILTER (status = 'WARNING') AS series_warned,
           CAST(coalesce(sum(total_records), 0) AS BIGINT) AS total_records,
           CAST(coalesce(sum(passed_records), 0) AS BIGINT) AS passed_records
    FROM calendar LEFT JOIN kept USING (run_date)
    GROUP BY run_date
)
SELECT *, passed_records / nullif(total_records, 0) * 100 AS pass_pct,
       sum(passed_records) OVER week / nullif(sum(total_records) OVER week, 0) * 100 AS pass_pct_7d
FROM days
WINDOW week AS (ORDER BY run_date ROWS 6 PRECEDING)
