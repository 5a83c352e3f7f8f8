WITH months AS ${month_values}, calendar AS (
    SELECT series_id,
           CAST(unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH)) AS DATE) AS month_start
    FROM months
    GROUP BY series_id
)
SELECT c.series_id, c.month_start,
       if(b.month_start = c.month_start, b.value, NULL) AS observed_value, b.value AS carried_value,
       coalesce(observed_value, b.value + (a.value - b.value) * date_diff('month', b.month_start, c.month_start)
                                          / date_diff('month', b.month_start, a.month_start)) AS interpolated_value,
       CAST(date_diff('month', b.month_start, c.month_start) AS INT) AS months_since
FROM calendar c
ASOF JOIN months b ON b.series_id = c.series_id AND c.month_start >= b.month_start
ASOF JOIN months a ON a.series_id = c.series_id AND c.month_start <= a.month_start
