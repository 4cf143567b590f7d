SELECT day::TIMESTAMP AS day,
       count(*) AS n,
       count(*) - count(hang_time) AS hang_time_nulls,
       count(*) FILTER (launch_angle < 0) AS bad_launch_angle
FROM whole_log
GROUP BY ALL
ORDER BY day NULLS FIRST
