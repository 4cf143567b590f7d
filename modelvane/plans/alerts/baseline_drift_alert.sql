SELECT window_start, column_name, n_current, js_distance, 0.10::DOUBLE AS threshold, js_distance > 0.10 AS triggered
FROM refresh_baseline_drift
WHERE model_version = ':all' AND slice_key IS NULL
QUALIFY window_start = max(window_start) OVER ()
