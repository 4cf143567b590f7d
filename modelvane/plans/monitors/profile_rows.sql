-- The daily monitor's profile of the log and of the baseline.
SELECT day, if(in_baseline, 'BASELINE', 'INPUT') AS log_type, model_version, slice_key, slice_value, column_name,
       sum(present)::BIGINT AS count, 100 * avg(1 - present) AS percent_null,
       avg(x) AS avg, min(x) AS min, max(x) AS max, NULL::DOUBLE AS accuracy_score
FROM grouped_cells
GROUP BY ALL
UNION ALL
SELECT day, if(in_baseline, 'BASELINE', 'INPUT'), model_version, slice_key, slice_value, ':table',
       count(*), NULL, NULL, NULL, NULL, avg(correct)
FROM grouped_cells
WHERE column_name = 'stadium'
GROUP BY ALL
