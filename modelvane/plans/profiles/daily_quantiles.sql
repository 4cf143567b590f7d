SELECT day, model_version, column_name, count(*) AS n,
       quantile_cont(x, 0.05) AS p05, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50,
       quantile_cont(x, 0.75) AS p75, quantile_cont(x, 0.95) AS p95
FROM grouped_cells
WHERE NOT in_baseline AND slice_key IS NULL AND is_double AND x IS NOT NULL
GROUP BY ALL
