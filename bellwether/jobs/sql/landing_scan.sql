SELECT object_key, CAST(place - 1 AS INT) AS obs_index, folder_date, series_id, series_name, captured_date, captured_ts,
       entry ->> 'date' AS date_text, entry ->> 'value' AS value_text
FROM (SELECT * EXCLUDE (doc, entries), unnest(entries) AS entry, generate_subscripts(entries, 1) AS place
      FROM ${landed_documents} WHERE kind = 'payload' AND folder_date IS NOT NULL)
