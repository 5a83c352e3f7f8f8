-- Changes between the values of consecutive calendar months.
WITH months AS ${month_values}
SELECT m.series_id, m.month_start, m.value - p.value AS change
FROM months m JOIN months p ON p.series_id = m.series_id AND p.month_start = m.month_start - INTERVAL 1 MONTH
