SELECT *
FROM (SELECT day::TIMESTAMP AS window_start, count(*) AS count, avg(correct) AS accuracy_score
      FROM dated_log
      GROUP BY ALL)
LEFT JOIN prediction_drift USING (window_start)
