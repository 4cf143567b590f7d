SELECT play_id, model_version, ingested_at,
       CASE WHEN isfinite(hang_time) AND isfinite(fielder_start_distance)
            THEN round(1 / (1 + exp(-(0.5 + 1.4 * (hang_time - 2.8) - 0.09 * (fielder_start_distance - 26)))), 4)
       END AS new_probability,
       (new_probability >= 0.5)::INT AS new_prediction,
       new_prediction = predicted_caught AS agrees
FROM whole_log
