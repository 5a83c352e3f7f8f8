WITH changes AS ${month_changes}
SELECT c.series_id, CAST(date_diff('month', c.month_start, n.month_start) AS INT) AS lead_months, count(*) AS n_pairs,
       if(min(c.change) < max(c.change) AND min(n.change) < max(n.change),
          corr(c.change, n.change), NULL) AS correlation
FROM changes c JOIN changes n ON n.series_id = 'UNRATE'
     AND n.month_start BETWEEN c.month_start - INTERVAL 6 MONTH AND c.month_start + INTERVAL 6 MONTH
GROUP BY 1, 2 HAVING count(*) >= 24
