SELECT max(window_start) AS window_start, max(js_distance) AS predicted_caught_js_distance,
       0.10::DOUBLE AS threshold, predicted_caught_js_distance > 0.10 AS triggered,
       max(js_distance) FILTER (model_version = ':all' AND slice_key IS NULL) AS overall_js_distance,
       overall_js_distance > 0.10 AS overall_triggered
FROM (SELECT * FROM refresh_drift_metrics
      WHERE column_name = 'predicted_caught'
      QUALIFY window_start = max(window_start) OVER ())
