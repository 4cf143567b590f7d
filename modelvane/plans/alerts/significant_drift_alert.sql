WITH classes AS (
    SELECT day::TIMESTAMP AS window_start, struct_pack(model_version, slice_key, slice_value) AS series, category,
           count(*) AS n
    FROM grouped_cells
    WHERE NOT in_baseline AND column_name = 'predicted_caught' AND category IS NOT NULL
    GROUP BY ALL
), first_class AS (
    SELECT own.window_start, own.series, arg_min(own.n, own.category) AS a,
           arg_min(coalesce(earlier.n, 0), own.category) AS b
    FROM classes AS own
    LEFT JOIN classes AS earlier
        ON earlier.window_start = own.window_start - INTERVAL 1 DAY AND earlier.series IS NOT DISTINCT FROM own.series
           AND earlier.category = own.category
    GROUP BY ALL
), tables AS (
    -- The log-likelihood, but for a constant, of the observed table and of each one with the same margins.
    SELECT drift.*,
           -lgamma(a + 1) - lgamma(n_current - a + 1) - lgamma(b + 1) - lgamma(n_compared - b + 1) AS observed,
           [-lgamma(k + 1) - lgamma(n_current - k + 1) - lgamma(a + b - k + 1) - lgamma(n_compared - a - b + k + 1)
            FOR k IN range(greatest(0, a + b - n_compared), least(n_current, a + b) + 1)] AS possible,
           list_max(possible) AS likeliest
    FROM drift_rows AS drift
    JOIN first_class
        ON first_class.window_start = drift.window_start
           AND series IS NOT DISTINCT FROM struct_pack(model_version, slice_key, slice_value)
    WHERE drift_type = 'CONSECUTIVE' AND column_name = 'predicted_caught' AND chi_sq_dof > 0
), tested AS (
    SELECT window_start, model_version, slice_key, slice_value, n_current, n_compared, js_distance,
           if(chi_sq_dof = 1, 'exact', 'chi_squared') AS test,
           if(chi_sq_dof = 1,
              list_sum([exp(x - likeliest) FOR x IN possible IF x <= observed + 1e-7])
                  / list_sum([exp(x - likeliest) FOR x IN possible]),
              chi_sq_pvalue) AS pvalue
    FROM tables
), ranked AS (
    SELECT *, count(*) OVER (PARTITION BY window_start) AS tests,
           count(*) OVER (PARTITION BY window_start ORDER BY pvalue) AS place
    FROM tested
)
SELECT * EXCLUDE (place)
FROM ranked
QUALIFY pvalue <= max(pvalue) FILTER (pvalue <= 0.05 * place / tests) OVER (PARTITION BY window_start)
