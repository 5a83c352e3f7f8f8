-- Each date's value in the newest capture that has it.
SELECT series_id, observation_date, max(captured_ts) AS captured_ts, arg_max(value, captured_ts) AS value
FROM ${feed_readings} GROUP BY ALL
