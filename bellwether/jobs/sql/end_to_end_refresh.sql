WITH loaded AS ${fact_after_ingestion}
SELECT * FROM (WITH fact_observations AS (SELECT * FROM loaded) SELECT * FROM ${economic_dashboard})
