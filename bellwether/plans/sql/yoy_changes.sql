SELECT series_id, observation_date, value AS current_value, value_1yr_ago, value_1mo_ago,
       avg_12 AS rolling_12mo_avg, avg_3 AS rolling_3mo_avg, CAST(year(observation_date) AS INT) AS obs_year,
       CAST(month(observation_date) AS INT) AS obs_month, CAST(quarter(observation_date) AS INT) AS obs_quarter,
       yoy_change_pct, mom_change_pct
FROM ${trailing_figures}
