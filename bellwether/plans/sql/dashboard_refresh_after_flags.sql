WITH decided AS (
    SELECT * FROM flag_reviews
    QUALIFY row_number() OVER (PARTITION BY series_id, observation_date ORDER BY reviewed_ts DESC, review_id DESC) = 1
), flagged AS (
    SELECT f.* REPLACE (if(d.review_id IS NULL, f.quality_flag, d.quality_flag) AS quality_flag)
    FROM fact_observations f LEFT JOIN decided d ON (f.series_id, f.observation_date) = (d.series_id, d.observation_date)
), before AS ${trailing_figures},
   after AS (WITH fact_observations AS (FROM flagged) SELECT * FROM ${trailing_figures}),
   listings AS (SELECT series_id, count(*) AS listed FROM dim_series GROUP BY ALL)
SELECT series_id, observation_date,
       CASE WHEN a.value IS NULL THEN 'delete' WHEN b.value IS NULL THEN 'insert' ELSE 'update' END AS change_type,
       if(a.value IS NULL, 0, coalesce(listed, 1)) AS dashboard_rows, a.value AS current_value,
       a.yoy_change_pct, a.mom_change_pct, a.avg_12 AS rolling_12mo_avg, a.avg_3 AS rolling_3mo_avg,
       if(series_id = 'UNRATE', a.sahm_rule_value, NULL) AS sahm_rule_value,
       if(series_id = 'UNRATE', a.economic_regime, NULL) AS economic_regime
FROM after a FULL JOIN before b USING (series_id, observation_date) LEFT JOIN listings USING (series_id)
WHERE a.last_13 IS DISTINCT FROM b.last_13
