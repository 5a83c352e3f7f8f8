-- Provider responses with their verdict and, for a success, their observations.
SELECT * EXCLUDE (doc),
       CAST(timezone('UTC', run_ts) AS DATE) AS run_date,
       'raw/' || strftime(run_date, '%Y/%m/%d') || '/' || series_id || '_' || run_date || '.json' AS object_key,
       coalesce(http_status < 400
                AND json_type(doc) = 'OBJECT'
                AND coalesce(json_type(doc, '$.observations'), 'ARRAY') = 'ARRAY'
                AND len(list_filter(json_type(doc, '$.observations[*]'), lambda t: t <> 'OBJECT')) = 0,
                false) AS succeeded,
       list_transform(json_extract(doc, '$.observations[*]'),
                      lambda e: {'date': (e ->> 'date'), 'value': (e ->> 'value')}) AS observations
FROM (SELECT * EXCLUDE (body), CASE WHEN json_valid(body) THEN CAST(body AS JSON) END AS doc FROM fetch_responses)
