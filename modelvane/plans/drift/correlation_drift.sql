WITH wide AS (
    SELECT if(in_baseline, NULL, day) AS day,
           ['launch_speed', 'launch_angle', 'hang_time', 'spray_angle', 'hit_distance', 'fielder_start_distance']
               AS names,
           [launch_speed, launch_angle, hang_time, spray_angle, hit_distance, fielder_start_distance] AS numbers
    FROM both_logs
    WHERE in_baseline OR day IS NOT NULL
), points AS (
    SELECT day, names[a] AS column_a, names[b] AS column_b, isfinite(numbers[a]) AND isfinite(numbers[b]) AS usable,
           if(usable, numbers[a], NULL) AS x, if(usable, numbers[b], NULL) AS y
    FROM wide, range(1, 7) AS firsts(a), range(1, 7) AS seconds(b)
    WHERE a < b
), measured AS (
    SELECT day, column_a, column_b, count(x) AS n,
           CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
    FROM points
    GROUP BY ALL
)
SELECT own.*, fixed.correlation AS baseline_correlation, own.correlation - fixed.correlation AS delta
FROM measured AS own LEFT JOIN (SELECT * FROM measured WHERE day IS NULL) AS fixed USING (column_a, column_b)
WHERE own.day IS NOT NULL
