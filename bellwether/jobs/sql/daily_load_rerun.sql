WITH landed AS ${landed_writes}, runs AS (
    SELECT *, 1 AS run FROM landed
    UNION ALL
    SELECT *, 2 FROM landed WHERE folder_date = (SELECT max(folder_date) FROM ${landed_documents})
), writes AS (
    SELECT *, (run, object_key, obs_index) AS turn FROM runs
)
SELECT * FROM ${fact_after_writes}
