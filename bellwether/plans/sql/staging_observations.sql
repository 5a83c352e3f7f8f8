SELECT * RENAME (value AS observation_value), CAST(year(observation_date) AS INT) AS obs_year,
       CAST(month(observation_date) AS INT) AS obs_month, CAST(quarter(observation_date) AS INT) AS obs_quarter
FROM fact_observations WHERE value IS NOT NULL AND quality_flag = 'PASSED'
