-- The last usable entry of each date in each capture.
SELECT series_id, captured_ts, observation_date, arg_max(value, obs_index) AS value FROM ${usable_feed} GROUP BY ALL
