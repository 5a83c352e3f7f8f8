WITH histories AS (
    SELECT series_id, max(observation_date) AS observation_date,
           list_reverse(list(coalesce(c.value, p.value) ORDER BY observation_date DESC)[1:12]) AS last_12
    FROM ${current_readings} c FULL JOIN ${passed_rows} p USING (series_id, observation_date)
    GROUP BY series_id
)
SELECT series_id, observation_date, sahm_rule_value, economic_regime FROM ${graded_histories}
