WITH passed AS (
    SELECT *, CAST(observation_date - INTERVAL 1 YEAR AS DATE) AS target,
           lag(observation_date, 12) OVER (PARTITION BY series_id ORDER BY observation_date) AS row_lag_date
    FROM ${passed_rows}
), based AS (
    SELECT p.*, if(p.target - b.observation_date <= 7, b.observation_date, NULL) AS base_date,
           if(base_date IS NULL, NULL, b.value) AS base_value,
           (p.value - base_value) / nullif(base_value, 0) * 100 AS change
    FROM passed p ASOF LEFT JOIN passed b ON b.series_id = p.series_id AND p.target >= b.observation_date
)
SELECT series_id, observation_date, value, base_date, base_value,
       try_cast(round(try_cast(change AS DECIMAL(38, 9)), 2) AS DECIMAL(18, 2)) AS yoy_change_pct,
       coalesce(base_date = row_lag_date, false) AS row_lag_agrees
FROM based
