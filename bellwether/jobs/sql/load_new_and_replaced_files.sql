WITH arrivals AS (
    SELECT object_key, landed_ts, NULL AS request_id, body FROM landing_files
    UNION ALL
    SELECT object_key, run_ts, request_id,
           CAST(json_object('series_id', series_id, 'captured_date', run_date, 'observations', observations,
                            'captured_ts', strftime(run_ts, '%Y-%m-%dT%H:%M:%S.%fZ')) AS VARCHAR)
    FROM ${judged_responses} WHERE succeeded
), seen AS (
    -- The run's number rides at the end of the key, behind a character that sorts before all others.
    SELECT object_key || chr(1) || load_run AS object_key, body
    FROM (SELECT *, 1 + (landed_ts >= '2025-07-02 07:00:00Z')::INT + (landed_ts >= '2025-07-05 12:00:00Z')::INT AS load_run
          FROM arrivals) a
    QUALIFY row_number() OVER (PARTITION BY load_run, a.object_key ORDER BY landed_ts DESC, request_id DESC NULLS LAST) = 1
), payloads AS (
    WITH landing_files AS (FROM seen)
    SELECT * FROM ${landed_documents} WHERE kind = 'payload' AND folder_date IS NOT NULL
), writes AS (
    WITH landing_files AS (FROM seen)
    SELECT *, lag(value) OVER (PARTITION BY series_id, observation_date ORDER BY object_key[-1], object_key, obs_index) AS replaced
    FROM ${landed_writes}
), effects AS (
    SELECT object_key, count(*) AS loaded,
           count(*) FILTER (replaced IS NULL AND f.captured_ts IS NULL) AS created,
           count(*) FILTER (coalesce(replaced, f.value) <> w.value) AS revised
    FROM writes w LEFT JOIN fact_observations f USING (series_id, observation_date)
    GROUP BY ALL
)
SELECT object_key[-1]::INT AS load_run, object_key[:-3] AS object_key, series_id, captured_ts,
       coalesce(loaded, 0) AS loaded_records, len(entries) - loaded_records AS skipped_records,
       coalesce(created, 0) AS new_records, coalesce(revised, 0) AS revised_records
FROM payloads LEFT JOIN effects USING (object_key)
