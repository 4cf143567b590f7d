-- The scores of each hit type per day and model, unsliced and per surface.
WITH sliced AS (
    SELECT timezone('UTC', scored_at)::DATE AS day, model_id, predicted_type, actual_type,
           unnest([NULL, 'surface']) AS slice_key, unnest([NULL, surface]) AS slice_value
    FROM trajectory_log
    WHERE scored_at IS NOT NULL AND predicted_type IS NOT NULL AND actual_type IS NOT NULL
), counts AS (
    SELECT day, model_id, slice_key, slice_value, class_name,
           count(*) FILTER (predicted_type = actual_type) AS tp,
           count(*) FILTER (class_name <> actual_type) AS fp,
           count(*) FILTER (class_name <> predicted_type) AS fn
    FROM (SELECT *, unnest(list_distinct([predicted_type, actual_type])) AS class_name FROM sliced)
    GROUP BY ALL
)
SELECT *, tp / nullif(tp + fp, 0) AS "precision", tp / nullif(tp + fn, 0) AS recall, 2 * tp / (2 * tp + fp + fn) AS f1
FROM counts
