WITH writes AS ${landed_writes}, days AS (
    SELECT folder_date AS run_date, count(*) FILTER (kind = 'payload') AS payload_files,
           count(*) FILTER (kind = 'broken') AS broken_files, CAST(coalesce(sum(len(entries)), 0) AS BIGINT) AS listed
    FROM ${landed_documents} WHERE folder_date IS NOT NULL GROUP BY ALL
), counted AS (
    SELECT *, (SELECT count(*) FROM writes WHERE folder_date = run_date) AS total_inserted FROM days
)
SELECT run_date, payload_files, broken_files, total_inserted, listed - total_inserted AS total_skipped,
       (SELECT count(*)
        FROM (SELECT series_id, observation_date FROM fact_observations
              UNION SELECT series_id, observation_date FROM writes WHERE folder_date <= run_date)) AS fact_rows
FROM counted
