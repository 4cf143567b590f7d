SELECT play_id, event_timestamp, launch_speed,
       coalesce(day >= '2025-04-23' AND isfinite(launch_speed), false) AS is_shifted,
       if(is_shifted, least(launch_speed + 4, 122), launch_speed) AS new_launch_speed
FROM both_logs
WHERE in_baseline
