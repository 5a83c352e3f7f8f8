-- The relation `entries` with its texts typed, null where unreadable.
SELECT * EXCLUDE (number_text),
       CASE WHEN regexp_full_match(date_text, '\d{4}-\d\d-\d\d') AND date_text NOT LIKE '0000%'
            THEN try_cast(date_text AS DATE) END AS observation_date,
       CASE WHEN regexp_full_match(number_text, '[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:inf|infinity|nan))')
            THEN try_cast(number_text AS DOUBLE) END AS value
FROM (SELECT *, regexp_replace(value_text, '^[ \t\n\v\f\r]+|[ \t\n\v\f\r]+$', '', 'g') AS number_text FROM entries)
