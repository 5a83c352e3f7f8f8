WITH models(model, layer) AS (
    VALUES ('staging_observations', 'staging'), ('yoy_changes', 'intermediate'),
           ('recession_indicator', 'intermediate'), ('economic_dashboard', 'mart')
), built(model, series_id, observation_date, is_null) AS (
    SELECT 'staging_observations', series_id, observation_date, observation_value IS NULL FROM ${staging_observations}
    UNION ALL SELECT 'yoy_changes', series_id, observation_date, current_value IS NULL FROM ${yoy_changes}
    UNION ALL SELECT 'recession_indicator', '', observation_date, unrate IS NULL FROM ${recession_indicator}
    UNION ALL SELECT 'economic_dashboard', series_id, observation_date, series_name IS NULL FROM ${economic_dashboard}
), per_key AS (
    SELECT model, series_id, observation_date, count(*) AS n, count(*) FILTER (is_null) AS nulls FROM built GROUP BY ALL
)
SELECT model, test_name, layer, CAST(coalesce(sum(n), 0) AS BIGINT) AS model_rows,
       CAST(if(test_name = 'unique', count(*) FILTER (n > 1), coalesce(sum(nulls), 0)) AS BIGINT) AS failures,
       if(failures = 0, 'pass', 'fail') AS status
FROM (SELECT *, unnest(['unique', 'not_null']) AS test_name FROM models) LEFT JOIN per_key USING (model)
GROUP BY model, test_name, layer
