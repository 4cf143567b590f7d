SELECT column_name, value, if(bool_and(in_baseline), 'vanished', 'new') AS status, count(*) AS n,
       min(event_timestamp) AS first_seen, max(event_timestamp) AS last_seen
FROM (SELECT *,
             unnest(['model_version', 'fielder_position', 'stadium', 'sensor_id']) AS column_name,
             unnest([model_version, fielder_position, stadium, sensor_id::TEXT]) AS value
      FROM both_logs)
WHERE value IS NOT NULL
GROUP BY ALL
HAVING count(DISTINCT in_baseline) = 1
