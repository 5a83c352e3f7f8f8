-- The exported payloads without their JSON text, whose layout is free.
SELECT series_id, series_name, CAST(timezone('UTC', captured_ts) AS DATE) AS captured_date, captured_ts,
       CAST(count(*) AS INT) AS record_count,
       list({'date': date_text, 'value': value_text} ORDER BY obs_index) AS observations
FROM (SELECT DISTINCT * FROM raw_observations) LEFT JOIN series_catalog USING (series_id)
GROUP BY series_id, series_name, captured_ts
