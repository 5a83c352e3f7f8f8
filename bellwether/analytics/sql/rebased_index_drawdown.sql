WITH marked AS (
    SELECT *, arg_min(value, observation_date) FILTER (observation_date >= DATE '2020-01-01') OVER series AS base,
           max({'value': value, 'day': observation_date}) OVER (series ORDER BY observation_date) AS peak
    FROM ${passed_rows}
    WINDOW series AS (PARTITION BY series_id)
)
SELECT series_id, observation_date, value, if(base > 0, value / base * 100, NULL) AS index_value,
       peak.value AS peak_value, peak.day AS peak_date,
       if(peak.value > 0, (value - peak.value) / peak.value * 100, NULL) AS drawdown_pct
FROM marked
