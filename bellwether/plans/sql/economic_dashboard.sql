SELECT series_id, series_name, frequency, units, source, observation_date, value AS current_value,
       value_1yr_ago, value_1mo_ago, yoy_change_pct, mom_change_pct,
       avg_12 AS rolling_12mo_avg, avg_3 AS rolling_3mo_avg,
       CAST(year(observation_date) AS INT) AS obs_year, CAST(month(observation_date) AS INT) AS obs_month,
       CAST(quarter(observation_date) AS INT) AS obs_quarter,
       if(series_id = 'UNRATE', sahm_rule_value, NULL) AS sahm_rule_value,
       if(series_id = 'UNRATE', gap >= 0.5, NULL) AS recession_signal,
       if(series_id = 'UNRATE', economic_regime, NULL) AS economic_regime, trend_direction, value_status
FROM ${trailing_figures} LEFT JOIN dim_series USING (series_id)
