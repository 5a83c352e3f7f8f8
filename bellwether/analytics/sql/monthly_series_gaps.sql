WITH present AS (
    SELECT series_id, month_start, lag(month_start) OVER (PARTITION BY series_id ORDER BY month_start) AS earlier
    FROM ${month_values}
    WHERE series_id IN (SELECT series_id FROM dim_series WHERE lower(trim(frequency, ' ')) = 'monthly')
)
SELECT series_id,
       CAST(earlier + INTERVAL 1 MONTH AS DATE) AS first_month,
       CAST(month_start - INTERVAL 1 MONTH AS DATE) AS last_month,
       CAST(date_diff('month', earlier, month_start) - 1 AS INT) AS missing_months,
       (SELECT count(*) FROM fact_observations f WHERE f.series_id = p.series_id
        AND f.observation_date >= p.earlier + INTERVAL 1 MONTH AND f.observation_date < p.month_start) AS filtered_rows
FROM present p
WHERE date_diff('month', earlier, month_start) > 1
