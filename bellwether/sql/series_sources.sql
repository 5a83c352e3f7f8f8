-- The least listed source of each series.
SELECT series_id, min(source) AS source FROM dim_series GROUP BY ALL
