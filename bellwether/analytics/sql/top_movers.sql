SELECT month_start, if(yoy_change_pct > 0, 'UP', 'DOWN') AS direction, CAST(row_number() OVER contest AS INT) AS place,
       series_id, observation_date, yoy_change_pct
FROM ${trailing_figures}
WHERE ends_month AND yoy_change_pct <> 0
WINDOW contest AS (PARTITION BY month_start, yoy_change_pct > 0 ORDER BY abs(yoy_change_pct) DESC, series_id)
QUALIFY place <= 10
