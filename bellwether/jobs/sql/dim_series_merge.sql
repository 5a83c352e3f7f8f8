WITH kept AS (
    SELECT * FROM dim_series WHERE series_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY series_id
        ORDER BY series_name NULLS LAST, frequency NULLS LAST, units NULLS LAST, source NULLS LAST)
)
SELECT coalesce(k.series_id, c.series_id) AS series_id, coalesce(c.series_name, k.series_name) AS series_name,
       frequency, units, source,
       CASE WHEN k.series_id IS NULL THEN 'inserted'
            WHEN c.series_id IS NOT NULL AND c.series_name IS DISTINCT FROM k.series_name THEN 'updated'
            ELSE 'unchanged' END AS action
FROM kept k FULL JOIN series_catalog c ON c.series_id = k.series_id
