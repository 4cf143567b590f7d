SELECT count(*) - count(hang_time) AS hang_time_nulls,
       count(*) FILTER (launch_angle < 0) AS neg_launch_angle,
       min(event_timestamp) AS min_ts,
       max(event_timestamp) AS max_ts
FROM whole_log
