SELECT DISTINCT * EXCLUDE (ingested_at, in_baseline, day, correct) FROM whole_log
