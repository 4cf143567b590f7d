-- Each row of both logs once per monitored column: `x` is its finite number, `category` its exact text.
SELECT *,
       CASE WHEN isfinite(number) THEN number END AS x,
       column_name NOT IN ('fielder_position', 'stadium', 'predicted_caught', 'actual_caught') AS is_double,
       (x IS NOT NULL OR category IS NOT NULL)::INT AS present
FROM (SELECT *,
             unnest(['launch_speed', 'launch_angle', 'hang_time', 'spray_angle', 'hit_distance',
                     'fielder_start_distance', 'caught_probability', 'predicted_caught', 'actual_caught',
                     'fielder_position', 'stadium']) AS column_name,
             unnest([launch_speed, launch_angle, hang_time, spray_angle, hit_distance,
                     fielder_start_distance, caught_probability, predicted_caught, actual_caught]) AS number,
             unnest([NULL, NULL, NULL, NULL, NULL, NULL, NULL, predicted_caught::TEXT, actual_caught::TEXT,
                     fielder_position, stadium]) AS category
      FROM both_logs)
