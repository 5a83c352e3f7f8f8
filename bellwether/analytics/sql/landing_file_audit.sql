SELECT object_key, kind, folder_date, series_id, if(kind = 'payload', name_series_id, NULL) AS name_series_id,
       series_id = name_series_id AS name_matches, CAST(len(entries) AS INT) AS listed_records,
       if(kind = 'payload', coalesce(record_count = len(entries), false), NULL) AS count_matches,
       CAST(folder_date - captured_date AS INT) AS days_late
FROM ${landed_documents}
