WITH writes AS (SELECT *, (captured_ts, obs_index) AS turn FROM ${usable_feed})
SELECT * FROM ${fact_after_writes}
