-- Every landed file with its kind and, for a payload, its fields.
WITH parsed AS (
    SELECT object_key, CASE WHEN json_valid(body) THEN CAST(body AS JSON) END AS doc,
           try_cast(replace(regexp_extract(object_key, '^raw/(\d{4}/\d\d/\d\d)/', 1), '/', '-') AS DATE) AS folder_date
    FROM landing_files
), kinds AS (
    SELECT *, CASE WHEN contains(object_key, 'pipeline_summary') THEN 'summary'
                   WHEN json_type(doc, '$.series_id') = 'VARCHAR' AND json_type(doc, '$.observations') = 'ARRAY'
                        AND len(list_filter(json_type(doc, '$.observations[*]'), lambda t: t <> 'OBJECT')) = 0
                        AND regexp_full_match(doc ->> 'captured_date', '\d{4}-\d\d-\d\d')
                        AND try_cast(doc ->> 'captured_date' AS DATE) IS NOT NULL
                        AND regexp_full_match(doc ->> 'captured_ts', '\d{4}-\d\d-\d\dT[\d:.]+(Z|[+-][\d:]+)')
                        AND try_cast(doc ->> 'captured_ts' AS TIMESTAMPTZ) IS NOT NULL THEN 'payload'
                   ELSE 'broken' END AS kind
    FROM parsed
)
SELECT object_key, folder_date, kind, doc,
       payload ->> 'series_id' AS series_id,
       payload ->> 'series_name' AS series_name,
       CAST(payload ->> 'captured_date' AS DATE) AS captured_date,
       CAST(payload ->> 'captured_ts' AS TIMESTAMPTZ) AS captured_ts,
       try_cast(payload ->> 'record_count' AS INT) AS record_count,
       json_extract(payload, '$.observations[*]') AS entries,
       split_part(string_split(object_key, '/')[-1], '_', 1) AS name_series_id
FROM (SELECT *, CASE WHEN kind = 'payload' THEN doc END AS payload FROM kinds)
