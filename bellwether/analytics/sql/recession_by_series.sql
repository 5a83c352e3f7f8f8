SELECT series_id, observation_date, value, avg_3, min_12, sahm_rule_value,
       gap >= 0.5 AS recession_signal, economic_regime
FROM ${trailing_figures}
