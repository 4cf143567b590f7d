WITH faulty AS (
    SELECT *, event_timestamp > lag(event_timestamp) OVER in_order + INTERVAL 60 MINUTES AS begins
    FROM dated_log
    WHERE sensor_id IS NOT NULL AND (hang_time IS NULL OR launch_angle < 0)
    WINDOW in_order AS (PARTITION BY sensor_id ORDER BY event_timestamp)
)
SELECT sensor_id, min(event_timestamp) AS first_at, max(event_timestamp) AS last_at, count(*) AS n,
       count(*) - count(hang_time) AS hang_time_nulls, count(*) FILTER (launch_angle < 0) AS bad_launch_angle
FROM (SELECT *, count(*) FILTER (begins) OVER (PARTITION BY sensor_id ORDER BY event_timestamp) AS burst FROM faulty)
GROUP BY sensor_id, burst
