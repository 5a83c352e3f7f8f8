WITH revisions AS (
    SELECT series_id, observation_date, arg_max(value, captured_ts) - arg_min(value, captured_ts) AS revision,
           abs(revision) AS size
    FROM ${feed_readings}
    GROUP BY series_id, observation_date
    HAVING count(*) > 1
)
SELECT series_id, count(*) AS dates_compared,
       count(*) FILTER (revision > 0) AS revised_up, count(*) FILTER (revision < 0) AS revised_down,
       avg(revision) AS mean_revision, avg(size) AS mean_abs_revision, max(size) AS max_abs_revision,
       first(observation_date ORDER BY size DESC, observation_date) FILTER (size > 0) AS most_revised_date
FROM revisions
GROUP BY series_id
