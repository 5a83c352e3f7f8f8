WITH writes AS (SELECT *, (object_key, obs_index) AS turn FROM ${landed_writes})
SELECT * FROM ${fact_after_writes}
