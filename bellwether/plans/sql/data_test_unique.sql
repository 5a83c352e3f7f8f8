SELECT series_id, captured_ts, date_text, count(*) AS n_records, count(DISTINCT obs_index) AS n_places
FROM raw_observations WHERE date_text IS NOT NULL GROUP BY ALL HAVING count(*) > 1
