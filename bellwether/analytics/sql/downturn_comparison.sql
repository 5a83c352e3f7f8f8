WITH starts AS (
    SELECT DISTINCT CAST(date_trunc('month', start_date) AS DATE) AS downturn_start
    FROM downturn_labels WHERE series_id = 'UNRATE'
), paths AS (
    SELECT series_id, downturn_start, CAST(date_diff('month', downturn_start, month_start) AS INT) AS months_from_start, value
    FROM ${month_values}, starts
    WHERE months_from_start BETWEEN -12 AND 24
), bases AS (
    SELECT series_id, downturn_start, arg_max(value, months_from_start) AS base_value
    FROM paths WHERE months_from_start < 0 GROUP BY ALL
)
SELECT *, value - base_value AS change, count(*) OVER earlier AS earlier_downturns,
       avg(value - base_value) OVER earlier AS earlier_mean_change
FROM paths JOIN bases USING (series_id, downturn_start)
WINDOW earlier AS (
    PARTITION BY series_id, months_from_start ORDER BY downturn_start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
