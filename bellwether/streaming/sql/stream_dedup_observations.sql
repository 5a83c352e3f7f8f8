SELECT DISTINCT series_id, captured_ts, obs_index, observation_date, value, landed_ts FROM ${usable_feed}
