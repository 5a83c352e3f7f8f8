WITH months AS (SELECT series_id, month_start, economic_regime FROM ${jobless_figures} WHERE ends_month)
SELECT p.economic_regime AS from_regime, m.economic_regime AS to_regime, count(*) AS n_months,
       count(*) / sum(count(*)) OVER (PARTITION BY p.economic_regime) AS probability
FROM months m JOIN months p ON p.series_id = m.series_id AND p.month_start = m.month_start - INTERVAL 1 MONTH
GROUP BY 1, 2
