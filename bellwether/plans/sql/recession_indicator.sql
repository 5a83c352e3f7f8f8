SELECT observation_date, value AS unrate, avg_3 AS unrate_3mo_avg, min_12 AS unrate_12mo_min, sahm_rule_value,
       gap >= 0.5 AS recession_signal, economic_regime
FROM ${trailing_figures} WHERE series_id = 'UNRATE'
