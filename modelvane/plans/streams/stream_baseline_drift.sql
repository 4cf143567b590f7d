WITH own AS (
    SELECT day, model_version, column_name, bin, count(*) AS a
    FROM pinned_cells
    WHERE NOT in_baseline AND day IS NOT NULL
    GROUP BY ALL
), fixed AS (
    SELECT *
    FROM (SELECT DISTINCT day, model_version, column_name FROM own)
    JOIN (SELECT column_name, bin, count(*) AS b FROM pinned_cells WHERE in_baseline GROUP BY ALL) USING (column_name)
), shares AS (
    SELECT day, model_version, column_name,
           (sum(a) OVER pair)::BIGINT AS n_current, (sum(b) OVER pair)::BIGINT AS n_compared,
           coalesce(a, 0) / n_current AS p, coalesce(b, 0) / n_compared AS q
    FROM own FULL JOIN fixed USING (day, model_version, column_name, bin)
    WINDOW pair AS (PARTITION BY day, model_version, column_name)
    QUALIFY n_compared > 0
)
SELECT * EXCLUDE (p, q),
       sqrt(abs(sum(if(p > 0, p * log2(2 * p / (p + q)), 0) + if(q > 0, q * log2(2 * q / (p + q)), 0))) / 2)
           AS js_distance
FROM shares
GROUP BY ALL
