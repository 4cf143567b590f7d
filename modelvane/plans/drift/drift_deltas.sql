WITH sides AS (
    SELECT day, column_name, count(x) AS n, avg(x) AS mean, quantile_cont(x, [0.25, 0.5, 0.75]) AS quartiles,
           100 * avg((x IS NULL)::INT) AS percent_null
    FROM day_and_baseline_values
    GROUP BY ALL
)
SELECT a.day, if(b.day IS NULL, 'BASELINE', 'CONSECUTIVE') AS drift_type, column_name,
       a.n AS n_current, b.n AS n_compared, a.mean - b.mean AS avg_delta,
       a.quartiles[1] - b.quartiles[1] AS p25_delta,
       a.quartiles[2] - b.quartiles[2] AS p50_delta,
       a.quartiles[3] - b.quartiles[3] AS p75_delta,
       a.percent_null - b.percent_null AS percent_null_delta
FROM sides AS a JOIN sides AS b USING (column_name)
WHERE a.day IS NOT NULL AND (b.day IS NULL OR b.day = a.day - 1)
