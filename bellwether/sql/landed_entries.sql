-- The observations of the payloads in day folders, typed.
WITH entries AS ${landing_scan}
SELECT * FROM ${typed_entries}
