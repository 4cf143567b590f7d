WITH records AS (
    SELECT 'inference_log' AS table_name, to_json(log) AS fields,
           MAP {'event_timestamp': event_timestamp, 'ingested_at': ingested_at} AS times
    FROM (SELECT play_id, model_version, fielder_position, stadium, predicted_caught, actual_caught, sensor_id,
                 event_timestamp, ingested_at FROM inference_log) AS log
    UNION ALL
    SELECT 'baseline_log', to_json(log), MAP {'event_timestamp': event_timestamp}
    FROM (SELECT play_id, model_version, fielder_position, stadium, predicted_caught, actual_caught, sensor_id,
                 event_timestamp FROM baseline_log) AS log
    UNION ALL
    SELECT 'trajectory_log', to_json(log), MAP {'scored_at': scored_at}
    FROM (SELECT * EXCLUDE (exit_speed, apex_height, weather, class_scores) FROM trajectory_log) AS log
), valid AS (
    SELECT *, timezone('UTC', times[timestamp_col]) AS moment, unnest(list_distinct(granularities)) AS granularity
    FROM monitor_specs JOIN records USING (table_name)
    WHERE times[timestamp_col] IS NOT NULL
      AND list_has_all(['1 hour', '1 day', '1 week', '1 month'], [coalesce(size, '') FOR size IN granularities])
      AND list_has_all(
          [name FOR name IN json_keys(fields) IF name NOT IN map_keys(times)],
          [coalesce(name, '') FOR name IN
              list_concat([model_id_col, prediction_col, coalesce(label_col, prediction_col)], slice_cols)])
), sliced AS (
    SELECT *, unnest(list_concat([NULL], list_distinct(slice_cols))) AS slice_key FROM valid
)
SELECT monitor_name, granularity, date_trunc(granularity[3:], moment)::TIMESTAMP AS window_start,
       fields ->> model_id_col AS model_id, slice_key, fields ->> slice_key AS slice_value, count(*) AS count,
       avg(((fields ->> prediction_col) = (fields ->> label_col))::INT) AS accuracy_score
FROM sliced
GROUP BY ALL
