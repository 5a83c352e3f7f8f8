-- The trailing figures of the jobless-rate series.
SELECT * FROM ${trailing_figures}
WHERE series_id IN (SELECT series_id FROM dim_series WHERE units = 'Percent of Labor Force')
