WITH counts AS (
    SELECT day, column_name, x, count(*) AS n FROM day_and_baseline_values WHERE x IS NOT NULL GROUP BY ALL
), sides AS (
    SELECT day, unnest(['CONSECUTIVE', 'BASELINE']) AS drift_type, column_name, x, n AS a, 0 AS b FROM counts
    UNION ALL
    SELECT day + 1, 'CONSECUTIVE', column_name, x, 0, n FROM counts
    UNION ALL
    SELECT days.day, 'BASELINE', column_name, x, 0, n
    FROM counts, (SELECT DISTINCT day FROM counts) AS days
    WHERE counts.day IS NULL
), gaps AS (
    SELECT day, drift_type, column_name,
           (sum(a) OVER whole)::BIGINT AS n_current, (sum(b) OVER whole)::BIGINT AS n_compared,
           abs(sum(a) OVER so_far / n_current - sum(b) OVER so_far / n_compared) AS gap,
           coalesce(lead(x) OVER so_far - x, 0) AS width
    FROM sides
    WHERE day IS NOT NULL
    WINDOW whole AS (PARTITION BY day, drift_type, column_name),
           so_far AS (PARTITION BY day, drift_type, column_name ORDER BY x)
)
SELECT * EXCLUDE (gap, width), max(gap) AS ks_statistic, sum(gap * width) AS wasserstein
FROM gaps
WHERE n_current > 0 AND n_compared > 0
GROUP BY ALL
