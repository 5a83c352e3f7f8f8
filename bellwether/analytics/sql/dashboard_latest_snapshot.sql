SELECT series_id, series_name, observation_date, value AS current_value, yoy_change_pct, mom_change_pct,
       trend_direction, value_status, cume_dist() OVER (PARTITION BY series_id ORDER BY value) AS history_share
FROM ${trailing_figures} LEFT JOIN series_catalog USING (series_id)
QUALIFY observation_date = max(observation_date) OVER (PARTITION BY series_id)
