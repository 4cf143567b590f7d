SELECT granularity,
       date_trunc(granularity[3:], event_timestamp)::TIMESTAMP AS window_start,
       window_start + granularity::INTERVAL AS window_end,
       model_version,
       count(*) AS n,
       avg(correct) AS accuracy_score,
       avg(launch_speed) FILTER (isfinite(launch_speed)) AS avg_launch_speed,
       100 * avg((isfinite(hang_time) IS NOT TRUE)::INT) AS hang_time_percent_null
FROM (SELECT *, unnest(['1 hour', '1 day', '1 week', '1 month']) AS granularity FROM dated_log)
GROUP BY ALL
