WITH loads AS (
    SELECT day, max(1 + (ingested_at >= '2025-05-29')::INT + (ingested_at >= '2025-06-05')::INT) AS last_load
    FROM dated_log
    GROUP BY day
)
SELECT day, model_version, column_name, count(x) AS count, 100 * avg(1 - present) AS percent_null,
       avg(x) AS avg, min(x) AS min, max(x) AS max, last_load
FROM dated_cells JOIN loads USING (day)
WHERE is_double
GROUP BY ALL
