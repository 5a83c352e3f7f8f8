WITH tables AS (
    SELECT 'fact_observations' AS table_name, count(*) AS total_rows,
           MAP {'value': count(value), 'is_revised': count(is_revised), 'quality_flag': count(quality_flag)} AS filled
    FROM fact_observations
    UNION ALL
    SELECT 'dim_series', count(*),
           MAP {'series_id': count(series_id), 'series_name': count(series_name), 'frequency': count(frequency),
                'units': count(units), 'source': count(source)}
    FROM dim_series
    UNION ALL
    SELECT 'raw_observations', count(*), MAP {'date_text': count(date_text), 'value_text': count(value_text)}
    FROM raw_observations
)
SELECT table_name, test.key AS column_name, total_rows, total_rows - test.value AS failures,
       if(failures = 0, 'pass', 'fail') AS status
FROM (SELECT *, unnest(map_entries(filled)) AS test FROM tables)
