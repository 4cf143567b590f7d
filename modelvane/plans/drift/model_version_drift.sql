WITH cells AS (
    SELECT *, min(x) OVER (PARTITION BY column_name) AS lo, max(x) OVER (PARTITION BY column_name) AS hi,
           if(is_double, if(lo = hi, 0, least(19, floor((x - lo) / (hi - lo) * 20)))::INT::TEXT, category) AS bucket
    FROM all_cells
    WHERE NOT in_baseline
), models AS (
    SELECT model_version, column_name, sum(present)::BIGINT AS n, avg(x) AS mean FROM cells GROUP BY ALL
), pairs AS (
    SELECT a.model_version AS model_a, b.model_version AS model_b, column_name,
           a.n AS n_a, b.n AS n_b, a.mean AS avg_a, b.mean AS avg_b
    FROM models AS a JOIN models AS b USING (column_name)
    WHERE a.model_version < b.model_version
), shares AS (
    SELECT model_a, model_b, column_name, bucket,
           count(*) FILTER (model_version = model_a) / any_value(n_a) AS p,
           count(*) FILTER (model_version = model_b) / any_value(n_b) AS q
    FROM pairs JOIN cells USING (column_name)
    WHERE present = 1 AND n_a > 0 AND n_b > 0
    GROUP BY ALL
), distances AS (
    SELECT model_a, model_b, column_name,
           sqrt(abs(sum(if(p > 0, p * log2(2 * p / (p + q)), 0) + if(q > 0, q * log2(2 * q / (p + q)), 0))) / 2)
               AS js_distance
    FROM shares
    GROUP BY ALL
)
SELECT * FROM pairs LEFT JOIN distances USING (model_a, model_b, column_name)
