WITH numbered AS (
    SELECT *, row_number() OVER () AS row_id FROM whole_log
), cells AS (
    SELECT row_id, play_id, model_version, ingested_at, unnest([
        ('play_id', NULL, play_id, true),
        ('event_timestamp', NULL, NULL, event_timestamp IS NOT NULL),
        ('model_version', NULL, model_version, true),
        ('launch_speed', launch_speed, NULL, false),
        ('launch_angle', launch_angle, NULL, false),
        ('hang_time', hang_time, NULL, false),
        ('spray_angle', spray_angle, NULL, false),
        ('hit_distance', hit_distance, NULL, false),
        ('fielder_position', NULL, fielder_position, false),
        ('fielder_start_distance', fielder_start_distance, NULL, false),
        ('stadium', NULL, stadium, false),
        ('caught_probability', caught_probability, NULL, false),
        ('predicted_caught', predicted_caught, NULL, false),
        ('actual_caught', actual_caught, NULL, false),
        ('sensor_id', sensor_id, NULL, false)
    ]::STRUCT(column_name TEXT, number DOUBLE, words TEXT, is_filled BOOLEAN)[], recursive := true)
    FROM numbered
), judged AS (
    SELECT *, CASE WHEN number IS NULL AND words IS NULL AND NOT is_filled THEN if(is_required, 'missing', NULL)
                   WHEN NOT isfinite(number) THEN 'not_finite'
                   WHEN number < min_value AND NOT isnan(min_value) THEN 'low'
                   WHEN number > max_value THEN 'high'
                   WHEN NOT list_contains(allowed_values, words) THEN 'not_allowed' END AS fault
    FROM cells JOIN column_rules USING (column_name)
)
SELECT play_id, model_version, ingested_at, count(*)::INT AS n_faults,
       string_agg(column_name || ':' || fault, ',' ORDER BY column_name) AS faults
FROM judged
WHERE fault IS NOT NULL
GROUP BY row_id, play_id, model_version, ingested_at
