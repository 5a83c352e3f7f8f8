-- Passed rows with their earlier values, means summed oldest first, recession gap and regime.
WITH histories AS (
    SELECT *,
           lag(value, 12) OVER w AS value_1yr_ago,
           lag(value) OVER w AS value_1mo_ago,
           (value - value_1yr_ago) / nullif(value_1yr_ago, 0) * 100 AS yearly_change,
           (value - value_1mo_ago) / nullif(value_1mo_ago, 0) * 100 AS monthly_change,
           list(value) OVER (w ROWS 12 PRECEDING) AS last_13,
           list(value) OVER (w ROWS 11 PRECEDING) AS last_12,
           observation_date = max(observation_date) OVER (PARTITION BY series_id, month_start) AS ends_month
    FROM (SELECT *, CAST(date_trunc('month', observation_date) AS DATE) AS month_start FROM ${passed_rows})
    WINDOW w AS (PARTITION BY series_id ORDER BY observation_date)
)
SELECT *,
       list_reduce(last_12, lambda total, item: total + item) / len(last_12) AS avg_12,
       try_cast(round(try_cast(yearly_change AS DECIMAL(38, 9)), 2) AS DECIMAL(18, 2)) AS yoy_change_pct,
       try_cast(round(try_cast(monthly_change AS DECIMAL(38, 9)), 2) AS DECIMAL(18, 2)) AS mom_change_pct,
       CASE sign(mom_change_pct) WHEN 1 THEN 'UP' WHEN -1 THEN 'DOWN' ELSE 'FLAT' END AS trend_direction,
       CASE WHEN value > avg_12 * 1.05 THEN 'ABOVE_AVERAGE' WHEN value < avg_12 * 0.95 THEN 'BELOW_AVERAGE'
            ELSE 'NORMAL' END AS value_status
FROM ${graded_histories}
