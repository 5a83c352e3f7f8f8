WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY run_ts DESC, request_id DESC) AS age
    FROM ${judged_responses}
)
SELECT series_id, count(age) AS attempts, count(*) FILTER (NOT succeeded) AS failures,
       coalesce(min(age) FILTER (succeeded) - 1, count(age)) AS failures_in_a_row,
       max(run_ts) FILTER (succeeded) AS last_success_ts,
       max(http_status) FILTER (age = 1) AS last_http_status,
       max(error_text) FILTER (age = 1) AS last_error_text
FROM series_catalog LEFT JOIN numbered USING (series_id)
GROUP BY series_id
HAVING count(*) FILTER (age = 1 AND succeeded) = 0
