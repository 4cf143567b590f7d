WITH cells AS (
    SELECT timezone('UTC', scored_at)::DATE AS day, model_id, unnest([
        ('exit_speed', 'continuous', if(isfinite(exit_speed), exit_speed, NULL)::TEXT, false),
        ('apex_height', 'continuous', apex_height::TEXT, false),
        ('spin_rpm', 'continuous', spin_rpm::TEXT, false),
        ('weather', 'nested', weather::TEXT, false),
        ('class_scores', 'nested', class_scores::TEXT, false),
        ('sensor_id', 'categorical', sensor_id::TEXT, false),
        ('is_night', 'categorical', is_night::TEXT, false),
        ('surface', 'categorical', surface, true),
        ('scout_note', 'categorical', scout_note, true),
        ('predicted_type', 'categorical', predicted_type, true),
        ('actual_type', 'categorical', actual_type, true)
    ]::STRUCT(column_name TEXT, kind TEXT, value TEXT, is_text BOOLEAN)[], recursive := true)
    FROM trajectory_log
    WHERE scored_at IS NOT NULL
)
SELECT day, model_id, column_name, kind,
       count(value) AS count,
       100 * avg((value IS NULL)::INT) AS percent_null,
       if(kind = 'categorical', count(DISTINCT value), NULL) AS distinct_count,
       avg(x) AS avg, min(x) AS min, max(x) AS max, stddev_samp(x) AS stddev,
       max(if(is_text, length(value), NULL))::INT AS max_length
FROM (SELECT *, if(kind = 'continuous', value, NULL)::DOUBLE AS x FROM cells)
GROUP BY day, model_id, column_name, kind
