WITH counts AS (
    SELECT series_id, captured_date, count(*) AS total_records,
           count(value) FILTER (observation_date IS NOT NULL) AS passed_records
    FROM ${checked_feed}
    GROUP BY ALL
)
SELECT *, total_records - passed_records AS failed_records,
       round_even(passed_records / total_records * 100, 2) AS quality_score,
       if(quality_score >= 99, 'PASSED', 'WARNING') AS status
FROM counts
