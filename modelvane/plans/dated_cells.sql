-- The cells of the log's rows that have a time.
SELECT * FROM all_cells WHERE NOT in_baseline AND day IS NOT NULL
