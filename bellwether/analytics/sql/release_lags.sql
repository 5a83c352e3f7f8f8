WITH dates AS (
    SELECT series_id, observation_date, min(captured_ts) AS first_seen,
           CAST(CAST(timezone('UTC', first_seen) AS DATE) - observation_date AS INT) AS lag_days
    FROM ${usable_feed}
    GROUP BY series_id, observation_date
)
SELECT series_id, count(*) AS n_releases, min(lag_days) AS min_lag_days, median(lag_days) AS median_lag_days,
       max(lag_days) AS max_lag_days, max(first_seen) AS last_release_ts
FROM dates d
WHERE observation_date > (SELECT max(e.observation_date) FROM dates e
                          WHERE e.series_id = d.series_id AND e.first_seen < d.first_seen)
GROUP BY series_id
