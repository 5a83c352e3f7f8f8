WITH neighbourhoods AS (
    SELECT *, list_sort(list(value) OVER (w ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING)) AS around,
           count(*) OVER (w ROWS BETWEEN 1 PRECEDING AND 1 FOLLOWING) = 3 AS is_inner
    FROM ${passed_rows}
    WINDOW w AS (PARTITION BY series_id ORDER BY observation_date)
), shifted AS (
    SELECT *, value / nullif(around[len(around) // 2 + 1], 0) AS ratio,
           try_cast(round(log10(if(ratio > 0, ratio, NULL))) AS INT) AS shift, value / pow(10, shift) AS likely_value
    FROM neighbourhoods
), counted AS (
    SELECT *, len(list_filter(around, lambda other: abs(likely_value - other) <= 0.2 * abs(other))) AS agreeing
    FROM shifted
)
SELECT series_id, observation_date, value, shift, likely_value
FROM counted
WHERE shift <> 0 AND 2 * agreeing > len(around) AND (is_inner OR agreeing >= 3)
