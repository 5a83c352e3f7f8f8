WITH ids AS (
    SELECT series_id FROM series_catalog
    UNION SELECT series_id FROM dim_series WHERE series_id IS NOT NULL
    UNION SELECT series_id FROM fact_observations
), counted AS (
    SELECT series_id, series_id IN (SELECT series_id FROM series_catalog) AS is_tracked,
           (SELECT count(*) FROM dim_series d WHERE d.series_id = i.series_id) AS dim_rows,
           (SELECT count(*) FROM fact_observations f WHERE f.series_id = i.series_id) AS fact_rows,
           (SELECT max(captured_date) FROM fact_observations f WHERE f.series_id = i.series_id) AS last_captured_date
    FROM ids i
)
SELECT *, CASE WHEN fact_rows = 0 THEN 'no_data' WHEN dim_rows = 0 THEN 'no_metadata'
               WHEN dim_rows > 1 THEN 'repeated_metadata' WHEN NOT is_tracked THEN 'untracked' ELSE 'none' END AS issue
FROM counted
