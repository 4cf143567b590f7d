SELECT max(window_start) AS window_start, min(accuracy_score) AS latest_accuracy,
       0.85::DOUBLE AS threshold, latest_accuracy < 0.85 AS triggered
FROM (SELECT * FROM model_quality_history QUALIFY window_start = max(window_start) OVER ())
