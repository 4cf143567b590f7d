WITH copies AS (
    SELECT day + lag::INT AS day, column_name, bin, lag FROM pinned_cells, range(8) AS lags(lag) WHERE NOT in_baseline
), sizes AS (
    SELECT day, column_name, count(*) FILTER (lag = 0) AS n_current, count(*) FILTER (lag > 0) AS n_compared,
           (count(DISTINCT lag) - 1)::INT AS days_compared
    FROM copies
    GROUP BY ALL
    HAVING n_current > 0 AND n_compared > 0
), shares AS (
    SELECT sizes.*, bin,
           count(*) FILTER (lag = 0) / any_value(n_current) AS p, count(*) FILTER (lag > 0) / any_value(n_compared) AS q
    FROM sizes JOIN copies USING (day, column_name)
    GROUP BY ALL
)
SELECT * EXCLUDE (bin, p, q),
       sqrt(abs(sum(if(p > 0, p * log2(2 * p / (p + q)), 0) + if(q > 0, q * log2(2 * q / (p + q)), 0))) / 2)
           AS js_distance
FROM shares
GROUP BY ALL
