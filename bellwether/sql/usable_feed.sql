-- Feed rows with a valid date and a numeric value.
SELECT * FROM ${checked_feed} WHERE observation_date IS NOT NULL AND value IS NOT NULL
