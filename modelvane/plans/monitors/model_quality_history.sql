SELECT day::TIMESTAMP AS window_start, (day + 1)::TIMESTAMP AS window_end, model_version,
       avg(correct) AS accuracy_score, count(*) AS count
FROM dated_log
GROUP BY ALL
ORDER BY window_start, model_version
