-- The small addend makes a mean that is exactly a half go up.
SELECT model_version,
       count(*) AS "rows",
       round(avg(predicted_caught) + 1e-12, 3) AS pred_catch_rate,
       round(avg(actual_caught) + 1e-12, 3) AS actual_catch_rate,
       round(avg(coalesce(correct, 0)) + 1e-12, 3) AS accuracy,
       round(avg(launch_speed), 1) AS avg_launch_speed
FROM whole_log
GROUP BY ALL
ORDER BY model_version
