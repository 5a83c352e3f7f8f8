WITH months AS ${month_values}, spans AS (
    SELECT m.*, n.value * if(abs(date_diff('month', m.month_start, n.month_start)) = 6, 1, 2) AS weighted
    FROM months m JOIN months n ON n.series_id = m.series_id
         AND n.month_start BETWEEN m.month_start - INTERVAL 6 MONTH AND m.month_start + INTERVAL 6 MONTH
), trends AS (
    SELECT series_id, month_start, value, if(count(*) = 13, sum(weighted) / 24, NULL) AS trend
    FROM spans
    GROUP BY series_id, month_start, value
), effects AS (
    SELECT series_id, season, if(count(effect) OVER s = 12, effect - avg(effect) OVER s, NULL) AS seasonal
    FROM (SELECT series_id, month(month_start) AS season, avg(value - trend) AS effect FROM trends GROUP BY ALL)
    WINDOW s AS (PARTITION BY series_id)
)
SELECT t.*, seasonal, value - seasonal AS adjusted
FROM trends t JOIN effects e ON e.series_id = t.series_id AND e.season = month(t.month_start)
