WITH tests (model, column_names, test_name) AS (
    VALUES ('staging_observations', 'observation_value', 'not_null'), ('staging_observations', 'is_revised', 'not_null'),
           ('staging_observations', 'series_id,observation_date', 'unique'),
           ('yoy_changes', 'yoy_change_pct', 'not_null'), ('yoy_changes', 'mom_change_pct', 'not_null'),
           ('yoy_changes', 'series_id,obs_year,obs_month', 'unique'),
           ('recession_indicator', 'observation_date', 'not_null'), ('recession_indicator', 'observation_date', 'unique'),
           ('economic_dashboard', 'frequency', 'not_null'), ('economic_dashboard', 'source', 'not_null'),
           ('economic_dashboard', 'series_name,observation_date', 'unique')
), model_rows AS (
    SELECT 'staging_observations' AS model, to_json(m) AS cells FROM ${staging_observations} m
    UNION ALL SELECT 'yoy_changes', to_json(m) FROM ${yoy_changes} m
    UNION ALL SELECT 'recession_indicator', to_json(m) FROM ${recession_indicator} m
    UNION ALL SELECT 'economic_dashboard', to_json(m) FROM ${economic_dashboard} m
), tested AS (
    SELECT tests.*, list_transform(string_split(column_names, ','), lambda name: cells ->> name) AS key, count(cells) AS copies
    FROM tests LEFT JOIN model_rows ON tests.model = model_rows.model
    GROUP BY ALL
), judged AS (
    SELECT *, list_count(key) < len(key) AS has_null, if(test_name = 'unique', copies > 1 AND NOT has_null, has_null) AS fails
    FROM tested
)
SELECT model, column_names, test_name, sum(copies)::BIGINT AS model_rows,
       sum(if(fails, if(test_name = 'unique', 1, copies), 0))::BIGINT AS failures,
       sum(if(fails, copies, 0))::BIGINT AS failing_rows, if(failures = 0, 'pass', 'fail') AS status
FROM judged GROUP BY model, column_names, test_name
