WITH captures AS (
    SELECT series_id, captured_ts, count(*) AS n, epoch_us(captured_ts) - epoch_us(lag(captured_ts) OVER w) AS pause
    FROM raw_observations
    GROUP BY series_id, captured_ts
    WINDOW w AS (PARTITION BY series_id ORDER BY captured_ts)
), numbered AS (
    SELECT *, count(*) FILTER (pause > 1800000000) OVER (PARTITION BY series_id ORDER BY captured_ts) AS session
    FROM captures
)
SELECT series_id, min(captured_ts) AS session_start, max(captured_ts) AS session_end,
       count(*) AS n_captures, CAST(sum(n) AS BIGINT) AS n_rows
FROM numbered
GROUP BY series_id, session
