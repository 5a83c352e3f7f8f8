-- The relation `histories` with the recession gap and regime of its list `last_12`, which runs oldest first.
SELECT *,
       list_reduce(last_3, lambda total, item: total + item) / len(last_3) AS avg_3,
       list_min(last_12) AS min_12,
       avg_3 - min_12 AS gap,
       try_cast(round(try_cast(gap AS DECIMAL(38, 9)), 2) AS DECIMAL(18, 2)) AS sahm_rule_value,
       CASE WHEN gap >= 0.5 THEN 'RECESSION SIGNAL' WHEN gap >= 0.3 THEN 'ELEVATED RISK'
            WHEN gap >= 0.1 THEN 'WATCH' ELSE 'NORMAL' END AS economic_regime
FROM (SELECT *, last_12[greatest(len(last_12) - 2, 1):] AS last_3 FROM histories)
