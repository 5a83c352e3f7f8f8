SELECT series_id, observation_date, value,
       CAST(row_number() OVER (PARTITION BY series_id ORDER BY observation_date DESC) AS INT) AS recency
FROM fact_observations WHERE observation_date >= DATE '2020-01-01' QUALIFY recency <= 100
