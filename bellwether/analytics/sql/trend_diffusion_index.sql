WITH months AS (
    SELECT series_id, month_start, coalesce(mom_change_pct, monthly_change, 0) AS change
    FROM ${trailing_figures}
    WHERE ends_month
)
SELECT coalesce(source, 'UNKNOWN') AS source, month_start, count(*) FILTER (change > 0) AS n_up,
       count(*) FILTER (change < 0) AS n_down, count(*) FILTER (change = 0) AS n_flat,
       100 * (n_up + n_flat / 2) / count(*) AS diffusion_index
FROM months LEFT JOIN ${series_sources} USING (series_id)
GROUP BY 1, 2
