WITH downturns AS (
    SELECT series_id, start_date, if(count(end_date) = count(*), max(end_date), NULL) AS end_date
    FROM downturn_labels
    GROUP BY series_id, start_date
), signals AS (
    SELECT * FROM ${trailing_figures} WHERE gap >= 0.5
)
SELECT d.*, min(s.observation_date) AS first_signal_date, CAST(first_signal_date - d.start_date AS INT) AS lag_days
FROM downturns d LEFT JOIN signals s
  ON s.series_id = d.series_id AND s.observation_date BETWEEN d.start_date AND coalesce(d.end_date, DATE '9999-12-31')
GROUP BY d.series_id, d.start_date, d.end_date
