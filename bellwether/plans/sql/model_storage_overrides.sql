WITH loaded AS ${daily_load}, before AS ${model_values},
     after AS (WITH fact_observations AS (FROM loaded) SELECT * FROM ${model_values}),
     cases AS (
         SELECT stage, model,
                if(model = if(stage = 'default', 'economic_dashboard', 'yoy_changes'), 'table', 'view') AS stored_as,
                stage = 'rebuilt' OR (stage = 'loaded' AND model = 'staging_observations') AS shows_load
         FROM unnest(['default', 'overridden', 'loaded', 'rebuilt']) s(stage),
              unnest(['staging_observations', 'yoy_changes', 'recession_indicator', 'economic_dashboard']) m(model)
     )
SELECT stage, model, stored_as, count(value) AS model_rows, max(observation_date) AS last_date, sum(value) AS value_sum
FROM cases LEFT JOIN (SELECT *, false AS shows_load FROM before UNION ALL SELECT *, true FROM after) USING (model, shows_load)
GROUP BY ALL
