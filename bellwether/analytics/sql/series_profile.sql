SELECT series_id, stored_rows, revised_rows, count(value) AS passed_rows, min(observation_date) AS first_date,
       max(observation_date) AS last_date, min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value,
       median(value) AS median_value, stddev_samp(value) AS stddev_value
FROM (SELECT series_id, count(*) AS stored_rows, count(*) FILTER (is_revised) AS revised_rows
      FROM fact_observations GROUP BY ALL)
LEFT JOIN ${passed_rows} USING (series_id) GROUP BY ALL
