WITH days AS (SELECT DISTINCT folder_date AS run_date FROM ${landed_documents} WHERE folder_date IS NOT NULL),
     written AS (
         SELECT d.run_date, series_id, observation_date, arg_max(value, (object_key, obs_index)) AS value
         FROM ${landed_writes} JOIN days d ON object_key[5:14] <= strftime(d.run_date, '%Y/%m/%d')
         GROUP BY ALL
     ), passed AS (
         SELECT run_date, series_id, observation_date, coalesce(w.value, f.value) AS shown
         FROM (FROM days, fact_observations) f FULL JOIN written w USING (run_date, series_id, observation_date)
         WHERE (f.captured_ts IS NULL OR quality_flag = 'PASSED') AND shown IS NOT NULL
     ), readings AS (
         SELECT unnest(['staging_observations', 'yoy_changes']) AS model, * FROM passed
         UNION ALL
         SELECT 'recession_indicator', * FROM passed WHERE series_id = 'UNRATE'
         UNION ALL
         SELECT model, run_date, series_id, observation_date, value
         FROM days, ${model_values} WHERE model = 'economic_dashboard'
     )
SELECT run_date, model, series_id, count(*) AS model_rows, max(observation_date) AS last_date, sum(shown) AS value_sum
FROM readings GROUP BY ALL
