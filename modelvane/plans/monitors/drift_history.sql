SELECT * EXCLUDE (n_current, n_compared, chi_sq_statistic, chi_sq_dof)
FROM refresh_drift_metrics
WHERE column_name IN ('launch_speed', 'predicted_caught', 'caught_probability', 'fielder_position')
ORDER BY column_name, window_start
