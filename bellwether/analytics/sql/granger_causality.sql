-- By the Frisch-Waugh theorem: correlate what the national change leaves unexplained on both sides.
WITH changes AS ${month_changes}, triples AS (
    SELECT c.series_id, c.change, n.change AS national, o.change AS outcome
    FROM changes c
    JOIN changes n ON n.series_id = 'UNRATE' AND n.month_start = c.month_start
    JOIN changes o ON o.series_id = 'UNRATE' AND o.month_start = c.month_start + INTERVAL 1 MONTH
    WHERE c.series_id <> 'UNRATE'
), residuals AS (
    SELECT *, change - national * regr_slope(change, national) OVER s AS own_part,
           outcome - national * regr_slope(outcome, national) OVER s AS new_part
    FROM triples
    WINDOW s AS (PARTITION BY series_id)
    QUALIFY count(*) OVER s >= 24
), tested AS (
    SELECT series_id, count(*) AS n_months,
           if(var_pop(own_part) * var_pop(new_part) > 1e-6 * var_pop(change) * var_pop(outcome),
              corr(own_part, new_part), NULL) AS r
    FROM residuals
    GROUP BY series_id
)
SELECT series_id, n_months, r AS partial_correlation,
       if(1 - r * r > 1e-6, (n_months - 3) * r * r / (1 - r * r), NULL) AS f_statistic
FROM tested
