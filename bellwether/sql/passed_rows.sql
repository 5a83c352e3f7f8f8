-- Stored observations that have a value and passed quality.
SELECT series_id, observation_date, value FROM fact_observations WHERE value IS NOT NULL AND quality_flag = 'PASSED'
