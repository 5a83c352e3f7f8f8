SELECT series_id, min(series_id) OVER same AS canonical_id, count(*) OVER same AS group_size,
       len(history) AS n_observations
FROM (SELECT series_id, list((observation_date, value) ORDER BY observation_date) AS history
      FROM fact_observations WHERE value IS NOT NULL GROUP BY ALL HAVING count(*) >= 12)
WINDOW same AS (PARTITION BY history) QUALIFY group_size > 1
