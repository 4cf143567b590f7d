WITH counts AS (
    SELECT shift, day + lag::INT AS day,
           greatest(0, least(19, floor((launch_speed + shift * (1 - lag) - 50) / 72 * 20))) AS bin,
           sum(1 - lag) AS a, sum(lag) AS b
    FROM both_logs, range(2) AS lags(lag), unnest([0, 1, 2, 4, 8]) AS shifts(shift)
    WHERE in_baseline AND day IS NOT NULL AND isfinite(launch_speed)
    GROUP BY ALL
), shares AS (
    SELECT shift, day, (sum(a) OVER pair)::BIGINT AS n_current, (sum(b) OVER pair)::BIGINT AS n_compared,
           a / n_current AS p, b / n_compared AS q
    FROM counts
    WINDOW pair AS (PARTITION BY shift, day)
    QUALIFY n_current > 0 AND n_compared > 0
)
SELECT shift, day, n_current, n_compared,
       sqrt(abs(sum(if(p > 0, p * log2(2 * p / (p + q)), 0) + if(q > 0, q * log2(2 * q / (p + q)), 0))) / 2)
           AS js_distance,
       js_distance > 0.10 AS triggered
FROM shares
GROUP BY shift, day, n_current, n_compared
