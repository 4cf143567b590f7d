-- The daily monitor's drift from the day before on the log's own grid, and from the baseline on their joint grid.
WITH typed AS (
    SELECT *, unnest(if(in_baseline, ['BASELINE'], ['BASELINE', 'CONSECUTIVE'])) AS drift_type FROM grouped_cells
), grids AS (
    SELECT drift_type, column_name, min(x) AS lo, max(x) AS hi FROM typed GROUP BY ALL
), counts AS (
    SELECT drift_type, day, model_version, [slice_key, slice_value] AS slice, column_name, is_double,
           CASE WHEN NOT is_double THEN category
                WHEN x IS NOT NULL THEN if(lo = hi, 0, least(19, floor((x - lo) / (hi - lo) * 20)))::INT::TEXT
           END AS bucket,
           count(*) AS n
    FROM typed JOIN grids USING (drift_type, column_name)
    GROUP BY ALL
), sides AS (
    SELECT *, true AS is_current FROM counts WHERE day IS NOT NULL
    UNION ALL
    SELECT * REPLACE (day + 1 AS day), false FROM counts WHERE drift_type = 'CONSECUTIVE'
    UNION ALL
    SELECT fixed.* REPLACE (own.day AS day, own.model_version AS model_version), false
    FROM counts AS fixed
    JOIN (SELECT DISTINCT day, model_version, slice FROM counts WHERE day IS NOT NULL) AS own
        ON fixed.slice IS NOT DISTINCT FROM own.slice AND fixed.day IS NULL
), buckets AS (
    SELECT struct_pack(day, model_version, slice, column_name, drift_type, is_double) AS pair, bucket,
           sum(if(is_current, n, 0))::DOUBLE AS a, sum(if(is_current, 0, n))::DOUBLE AS b
    FROM sides
    GROUP BY ALL
), shares AS (
    SELECT *,
           sum(if(bucket IS NULL, 0, a)) OVER (PARTITION BY pair) AS n_a,
           sum(if(bucket IS NULL, 0, b)) OVER (PARTITION BY pair) AS n_b,
           bucket IS NOT NULL AND n_a > 0 AND n_b > 0 AS counts_in,
           a / n_a AS p, b / n_b AS q,
           (a + b) * n_a / (n_a + n_b) AS expected_a, (a + b) * n_b / (n_a + n_b) AS expected_b
    FROM buckets
), measured AS (
    SELECT pair, n_a, n_b,
           sum(if(a > 0, p * log2(2 * p / (p + q)), 0) + if(b > 0, q * log2(2 * q / (p + q)), 0))
               FILTER (counts_in) / 2 AS divergence,
           sum((a - expected_a) ^ 2 / expected_a + (b - expected_b) ^ 2 / expected_b) FILTER (counts_in) AS statistic,
           sum(1) FILTER (counts_in) - 1 AS dof
    FROM shares
    GROUP BY ALL
    HAVING sum(a) > 0 AND sum(b) > 0
)
SELECT pair.day::TIMESTAMP AS window_start, pair.model_version, pair.slice[1] AS slice_key,
       pair.slice[2] AS slice_value, pair.column_name, pair.drift_type,
       n_a::BIGINT AS n_current, n_b::BIGINT AS n_compared, sqrt(abs(divergence)) AS js_distance,
       if(pair.is_double, NULL, statistic) AS chi_sq_statistic,
       if(pair.is_double, NULL, dof)::INT AS chi_sq_dof,
       -- One minus the series of the lower incomplete gamma function.
       CASE WHEN pair.is_double OR statistic IS NULL THEN NULL
            WHEN dof = 0 OR statistic = 0 THEN 1
            WHEN statistic > 600 THEN 0
            ELSE greatest(0, 1 - list_sum([
                exp((dof / 2 + i) * ln(statistic / 2) - statistic / 2 - lgamma(dof / 2 + i + 1)) FOR i IN range(600)]))
       END AS chi_sq_pvalue
FROM measured
