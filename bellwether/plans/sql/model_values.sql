-- Every row of every model, with its value.
SELECT unnest(['staging_observations', 'yoy_changes']) AS model, * FROM ${passed_rows}
UNION ALL
SELECT 'recession_indicator', * FROM ${passed_rows} WHERE series_id = 'UNRATE'
UNION ALL
SELECT 'economic_dashboard', p.* FROM ${passed_rows} p LEFT JOIN dim_series d ON p.series_id = d.series_id
