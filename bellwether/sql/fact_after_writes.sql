-- The fact table after the relation `writes` is applied one row at a time, in the order of its column `turn`.
WITH ordered AS (
    SELECT *, lag(value) OVER in_turn AS replaced, lead(value) OVER in_turn IS NULL AS is_last
    FROM writes
    WINDOW in_turn AS (PARTITION BY series_id, observation_date ORDER BY turn)
)
SELECT series_id, observation_date, w.value, w.captured_date, w.captured_ts,
       coalesce(coalesce(w.replaced, f.value) <> w.value, false) AS is_revised,
       CASE WHEN f.captured_ts IS NULL THEN 'PASSED' ELSE f.quality_flag END AS quality_flag
FROM ordered w LEFT JOIN fact_observations f USING (series_id, observation_date)
WHERE w.is_last
UNION ALL
SELECT f.* FROM fact_observations f ANTI JOIN ordered USING (series_id, observation_date)
