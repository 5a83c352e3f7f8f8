-- The fact table once the provider's responses are landed and loaded.
WITH entries AS (
    SELECT *, unnest(observations).date AS date_text, unnest(observations).value AS value_text,
           generate_subscripts(observations, 1) AS place
    FROM ${ingest_land_payloads}
), writes AS (
    SELECT *, (captured_date, place) AS turn
    FROM ${typed_entries}
    WHERE observation_date IS NOT NULL AND value IS NOT NULL
)
SELECT * FROM ${fact_after_writes}
