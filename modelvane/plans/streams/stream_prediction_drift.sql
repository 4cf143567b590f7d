SELECT window_start::DATE AS day, slice_key, slice_value, n_current, n_compared, js_distance,
       js_distance > 0.10 AS triggered
FROM refresh_drift_metrics
WHERE column_name = 'predicted_caught' AND model_version = ':all' AND js_distance IS NOT NULL
  AND slice_key IS DISTINCT FROM 'fielder_position'
