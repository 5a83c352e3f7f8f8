SELECT p.*, r.observation_date AS regime_date, r.economic_regime
FROM ${passed_rows} p ASOF LEFT JOIN ${recession_indicator} r ON p.observation_date >= r.observation_date
