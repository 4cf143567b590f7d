WITH sides AS (
    SELECT sensor_id, if(in_baseline, NULL, date_trunc('week', day))::DATE AS week_start, column_name,
           count(*) AS n, avg(x) AS avg, var_samp(x) AS variance, min(x) = max(x) AS is_constant
    FROM all_cells
    WHERE is_double AND column_name <> 'caught_probability' AND x IS NOT NULL AND sensor_id IS NOT NULL
      AND (in_baseline OR day IS NOT NULL)
    GROUP BY ALL
)
SELECT a.* EXCLUDE (variance, is_constant), coalesce(b.n, 0) AS baseline_n, b.avg AS baseline_avg,
       if(a.is_constant AND b.is_constant, NULL, (a.avg - b.avg) / sqrt(a.variance / a.n + b.variance / b.n))
           AS t_statistic
FROM sides AS a LEFT JOIN (SELECT * FROM sides WHERE week_start IS NULL) AS b USING (sensor_id, column_name)
WHERE a.week_start IS NOT NULL
