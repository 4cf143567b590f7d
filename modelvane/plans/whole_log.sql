-- Every row of the log.
SELECT * FROM both_logs WHERE NOT in_baseline
