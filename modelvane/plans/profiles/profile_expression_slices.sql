SELECT day, model_version, slice_key, slice_value,
       count(*) AS n, avg(predicted_caught) AS pred_catch_rate, avg(correct) AS accuracy_score
FROM (SELECT *,
             unnest([NULL, 'negative_angle', 'no_hang_time', 'outfield']) AS slice_key,
             unnest([NULL, launch_angle < 0, hang_time IS NULL, fielder_position IN ('LF', 'CF', 'RF')])::TEXT
                 AS slice_value
      FROM dated_log)
GROUP BY ALL
