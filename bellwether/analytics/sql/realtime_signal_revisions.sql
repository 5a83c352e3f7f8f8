WITH at_the_time AS (
    WITH histories AS (
        SELECT series_id, captured_ts, max(observation_date) AS observation_date,
               list_reverse(list(value ORDER BY observation_date DESC)[1:12]) AS last_12
        FROM ${feed_readings}
        GROUP BY ALL
    )
    SELECT * FROM ${graded_histories}
), in_hindsight AS (
    WITH histories AS (
        SELECT series_id, observation_date,
               list(value) OVER (PARTITION BY series_id ORDER BY observation_date ROWS 11 PRECEDING) AS last_12
        FROM ${current_readings}
    )
    SELECT * FROM ${graded_histories}
)
SELECT series_id, captured_ts, observation_date, t.economic_regime AS realtime_regime,
       h.economic_regime AS revised_regime, realtime_regime <> revised_regime AS regime_changed
FROM at_the_time t JOIN in_hindsight h USING (series_id, observation_date)
