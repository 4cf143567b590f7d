-- The day-over-day drift of the predictions, over all rows.
SELECT window_start, js_distance
FROM refresh_drift_metrics
WHERE column_name = 'predicted_caught' AND model_version = ':all' AND slice_key IS NULL
