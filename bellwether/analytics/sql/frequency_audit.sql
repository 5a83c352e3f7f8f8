WITH declarations AS (
    SELECT series_id, min(frequency) AS declared_frequency, count(DISTINCT frequency) AS spellings
    FROM dim_series
    WHERE trim(frequency, ' ') <> ''
    GROUP BY ALL
)
SELECT series_id, usual_step_days,
       CASE WHEN usual_step_days <= 4 THEN 'Daily'
            WHEN usual_step_days <= 10 THEN 'Weekly'
            WHEN usual_step_days BETWEEN 28 AND 31 THEN 'Monthly'
            WHEN usual_step_days BETWEEN 89 AND 92 THEN 'Quarterly'
            WHEN usual_step_days BETWEEN 365 AND 366 THEN 'Annual' END AS inferred_frequency,
       declared_frequency,
       CASE WHEN declared_frequency IS NULL THEN 'undeclared'
            WHEN spellings > 1 THEN 'conflicting'
            WHEN inferred_frequency IS NULL THEN 'irregular'
            WHEN declared_frequency = inferred_frequency THEN 'ok'
            WHEN lower(trim(declared_frequency, ' ')) = lower(inferred_frequency) THEN 'misspelt'
            ELSE 'wrong' END AS verdict
FROM ${series_freshness} LEFT JOIN declarations USING (series_id)
