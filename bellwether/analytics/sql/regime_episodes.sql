WITH marked AS (
    SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY observation_date)
              - row_number() OVER (PARTITION BY series_id, economic_regime ORDER BY observation_date) AS stretch
    FROM ${jobless_figures}
)
SELECT series_id, min(observation_date) AS start_date, max(observation_date) AS end_date, economic_regime,
       lag(economic_regime) OVER w AS previous_regime, count(*) AS n_rows, max(value) AS peak_value,
       lead(economic_regime) OVER w IS NULL AS is_current
FROM marked
GROUP BY series_id, economic_regime, stretch
WINDOW w AS (PARTITION BY series_id ORDER BY min(observation_date))
