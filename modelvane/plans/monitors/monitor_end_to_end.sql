WITH days AS (
    SELECT day::TIMESTAMP AS window_start, count(*) AS n,
           avg(launch_speed) FILTER (isfinite(launch_speed)) AS avg_launch_speed,
           min(launch_angle) FILTER (isfinite(launch_angle)) AS min_launch_angle,
           100 * avg((isfinite(hang_time) IS NOT TRUE)::INT) AS hang_time_percent_null
    FROM dated_log
    GROUP BY ALL
), weakest AS (
    SELECT window_start, min(accuracy_score) AS lowest_accuracy FROM model_quality_history GROUP BY ALL
)
SELECT window_start, n, lowest_accuracy, avg_launch_speed, min_launch_angle, hang_time_percent_null,
       js_distance AS prediction_js, lowest_accuracy < 0.85 AS accuracy_alert, js_distance > 0.10 AS drift_alert
FROM days JOIN weakest USING (window_start) LEFT JOIN prediction_drift USING (window_start)
