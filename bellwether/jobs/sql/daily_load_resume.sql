-- A stop and restart must leave no trace.
SELECT * FROM ${daily_load}
