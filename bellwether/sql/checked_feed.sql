-- The capture feed with its texts typed, null where unreadable.
WITH entries AS (SELECT *, CAST(timezone('UTC', captured_ts) AS DATE) AS captured_date FROM raw_observations)
SELECT * FROM ${typed_entries}
