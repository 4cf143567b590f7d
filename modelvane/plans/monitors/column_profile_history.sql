SELECT * EXCLUDE (window_end, granularity, log_type, accuracy_score)
FROM refresh_profile_metrics
WHERE column_name IN ('launch_speed', 'predicted_caught', 'hang_time', 'launch_angle')
ORDER BY column_name, window_start
