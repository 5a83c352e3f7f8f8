WITH entries AS (
    SELECT *, CAST(len(observations) AS INT) AS records,
           {'series_id': series_id, 'status': 'success', 'records': records, 's3_key': object_key} AS success,
           {'series_id': series_id, 'error': coalesce(error_text, 'unreadable response')} AS failure
    FROM ${judged_responses}
)
SELECT run_ts, run_date, CAST(count(*) AS INT) AS total_series,
       CAST(count(*) FILTER (succeeded) AS INT) AS successful,
       CAST(count(*) FILTER (NOT succeeded) AS INT) AS failed,
       coalesce(list(success ORDER BY request_id) FILTER (succeeded), []) AS series_results,
       coalesce(list(failure ORDER BY request_id) FILTER (NOT succeeded), []) AS failed_series
FROM entries
GROUP BY run_ts, run_date
