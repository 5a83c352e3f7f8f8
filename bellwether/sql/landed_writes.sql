-- The landed observations that a load applies.
SELECT * FROM ${landed_entries} WHERE observation_date IS NOT NULL AND value IS NOT NULL
