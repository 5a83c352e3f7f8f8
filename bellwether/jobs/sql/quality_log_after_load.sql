-- The quality log once every day is loaded, without `run_ts`, which is the time of loading.
SELECT * EXCLUDE (run_ts) FROM quality_run_log
UNION ALL
SELECT folder_date, name_series_id, total, passed, total - passed,
       if(total = 0, 0, round_even(passed / total * 100, 2)) AS score, if(score >= 99, 'PASSED', 'WARNING')
FROM (SELECT folder_date, name_series_id, CAST(len(entries) AS INT) AS total, CAST(coalesce(n, 0) AS INT) AS passed
      FROM ${landed_documents}
      LEFT JOIN (SELECT object_key, count(*) AS n FROM ${landed_writes} GROUP BY ALL) USING (object_key)
      WHERE kind = 'payload' AND folder_date IS NOT NULL)
