WITH before AS ${trailing_figures}, loaded AS ${daily_load},
     after AS (WITH fact_observations AS (SELECT * FROM loaded) SELECT * FROM ${trailing_figures})
SELECT series_id, observation_date, if(b.value IS NULL, 'insert', 'update') AS change_type, a.value AS current_value,
       a.yoy_change_pct, a.mom_change_pct, a.avg_12 AS rolling_12mo_avg, a.avg_3 AS rolling_3mo_avg
FROM after a LEFT JOIN before b USING (series_id, observation_date)
WHERE a.last_13 IS DISTINCT FROM b.last_13
