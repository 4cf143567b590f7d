SELECT DISTINCT update_id, model_version, event_timestamp, predicted_caught, play_id,
       timezone('UTC', labeled_at) AS labeled_at, verdict.actual_caught,
       predicted_caught = verdict.actual_caught AS is_correct
FROM dated_log JOIN label_updates AS verdict USING (play_id)
WHERE is_correct IS NOT NULL
  AND timezone('UTC', verdict.labeled_at) BETWEEN event_timestamp AND event_timestamp + INTERVAL 72 HOURS
