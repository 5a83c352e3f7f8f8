SELECT series_id, grain, CAST(date_trunc(grain, observation_date) AS DATE) AS period_start, count(*) AS n_observations,
       avg(value) AS mean_value, min(value) AS min_value, max(value) AS max_value,
       arg_min(value, observation_date) AS open_value, arg_max(value, observation_date) AS close_value
FROM (SELECT *, unnest(['month', 'quarter', 'year']) AS grain FROM ${passed_rows}) GROUP BY ALL
