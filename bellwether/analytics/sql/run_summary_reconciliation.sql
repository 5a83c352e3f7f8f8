WITH documents AS ${landed_documents}, claims AS (
    SELECT entry ->> 's3_key' AS object_key, max(try_cast(entry ->> 'records' AS INT)) AS claimed_records,
           true AS is_claimed
    FROM (SELECT unnest(json_extract(doc, '$.series_results[*]')) AS entry FROM documents WHERE kind = 'summary')
    WHERE (entry ->> 's3_key') IS NOT NULL
    GROUP BY ALL
)
SELECT object_key, claimed_records, CAST(len(entries) AS INT) AS listed_records,
       CASE WHEN kind IS NULL THEN 'lost' WHEN kind = 'broken' THEN 'broken' WHEN is_claimed IS NULL THEN 'unlisted'
            WHEN claimed_records = len(entries) THEN 'ok' ELSE 'count_differs' END AS outcome
FROM claims FULL JOIN (SELECT * FROM documents WHERE kind <> 'summary') USING (object_key)
