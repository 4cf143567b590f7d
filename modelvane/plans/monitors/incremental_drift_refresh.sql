WITH ranges AS (
    SELECT column_name, min_value AS low, max_value AS high, 1 AS preference FROM column_rules
    UNION ALL
    SELECT column_name, min(x), max(x), if(in_baseline, 2, 3) FROM all_cells GROUP BY column_name, in_baseline
), grids AS (
    SELECT column_name, arg_min(low, preference) AS low, arg_min(high, preference) AS high
    FROM ranges
    WHERE isfinite(ranges.low) AND isfinite(ranges.high) AND ranges.low < ranges.high
    GROUP BY ALL
), counts AS (
    SELECT day, model_version, slice_key, slice_value, column_name,
           CASE WHEN NOT is_double THEN category
                WHEN x IS NOT NULL THEN greatest(0, least(19, floor((x - low) / (high - low) * 20)))::INT::TEXT
           END AS bucket,
           count(*) AS n
    FROM grouped_cells LEFT JOIN grids USING (column_name)
    WHERE NOT in_baseline
    GROUP BY ALL
), buckets AS (
    SELECT struct_pack(day := day + lag::INT, model_version, slice_key, slice_value, column_name) AS pair, bucket,
           sum(n * (1 - lag)) AS a, sum(n * lag) AS b
    FROM counts, range(2) AS lags(lag)
    GROUP BY ALL
), shares AS (
    SELECT *,
           sum(if(bucket IS NULL, 0, a)) OVER (PARTITION BY pair)::BIGINT AS n_current,
           sum(if(bucket IS NULL, 0, b)) OVER (PARTITION BY pair)::BIGINT AS n_compared,
           a / n_current AS p, b / n_compared AS q
    FROM buckets
)
SELECT pair.day::TIMESTAMP AS window_start, pair.model_version, pair.slice_key, pair.slice_value, pair.column_name,
       n_current, n_compared,
       sqrt(abs(sum(if(a > 0, p * log2(2 * p / (p + q)), 0) + if(b > 0, q * log2(2 * q / (p + q)), 0))
           FILTER (bucket IS NOT NULL AND n_current > 0 AND n_compared > 0)) / 2) AS js_distance
FROM shares
GROUP BY ALL
HAVING sum(a) > 0 AND sum(b) > 0
