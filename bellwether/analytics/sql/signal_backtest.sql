WITH marked AS (
    SELECT series_id, gap, unnest([0.1, 0.3, 0.5]) AS threshold,
           EXISTS (SELECT 1 FROM downturn_labels l WHERE l.series_id = t.series_id
                   AND t.observation_date BETWEEN l.start_date AND coalesce(l.end_date, t.observation_date)) AS actual
    FROM ${trailing_figures} t
    WHERE series_id IN (SELECT series_id FROM downturn_labels)
)
SELECT series_id, threshold,
       count(*) FILTER (gap >= threshold AND actual) AS true_positives,
       count(*) FILTER (gap >= threshold AND NOT actual) AS false_positives,
       count(*) FILTER (gap < threshold AND actual) AS false_negatives,
       count(*) FILTER (gap < threshold AND NOT actual) AS true_negatives,
       true_positives / nullif(true_positives + false_positives, 0) AS signal_precision,
       true_positives / nullif(true_positives + false_negatives, 0) AS signal_recall
FROM marked
GROUP BY series_id, threshold
