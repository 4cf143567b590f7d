-- The log's rows that have a time.
SELECT * FROM whole_log WHERE day IS NOT NULL
