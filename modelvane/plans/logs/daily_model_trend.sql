-- The small addend makes a mean that is exactly a half go up.
SELECT day::TIMESTAMP AS day,
       model_version,
       count(*) AS n,
       round(avg(launch_speed), 1) AS avg_launch_speed,
       round(avg(predicted_caught) + 1e-12, 3) AS pred_catch_rate,
       round(avg(actual_caught) + 1e-12, 3) AS actual_catch_rate
FROM whole_log
GROUP BY ALL
ORDER BY day NULLS FIRST, model_version
