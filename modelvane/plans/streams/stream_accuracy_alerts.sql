SELECT time_bucket(INTERVAL 6 HOURS, event_timestamp) - back * INTERVAL 6 HOURS AS window_start,
       window_start + INTERVAL 24 HOURS AS window_end,
       model_version, count(*) AS n, count(correct) AS labeled,
       avg(correct) AS accuracy_score, avg(correct) < 0.85 AS triggered
FROM dated_log, range(4) AS slides(back)
GROUP BY ALL
