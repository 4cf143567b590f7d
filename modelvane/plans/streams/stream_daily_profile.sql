SELECT day, model_version, column_name, sum(present)::BIGINT AS count, 100 * avg(1 - present) AS percent_null,
       avg(x) AS avg, min(x) AS min, max(x) AS max
FROM dated_cells
GROUP BY ALL
