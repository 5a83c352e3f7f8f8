SELECT month_start, count(*) AS n_series,
       count(*) FILTER (gap >= 0.5) AS n_signal, count(*) FILTER (gap >= 0.3 AND gap < 0.5) AS n_elevated,
       count(*) FILTER (gap >= 0.1 AND gap < 0.3) AS n_watch, count(*) FILTER (gap < 0.1) AS n_normal,
       n_signal / n_series AS signal_share
FROM ${jobless_figures}
WHERE ends_month
GROUP BY month_start
