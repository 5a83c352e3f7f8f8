-- Each series' last passed value in every calendar month.
SELECT series_id, CAST(date_trunc('month', observation_date) AS DATE) AS month_start,
       arg_max(value, observation_date) AS value
FROM ${passed_rows} GROUP BY ALL
