SELECT day::TIMESTAMP AS window_start, (day + 1)::TIMESTAMP AS window_end, '1 day' AS granularity, * EXCLUDE (day)
FROM profile_rows
WHERE log_type = 'INPUT'
