-- The rows of the log and of the baseline, with their UTC times and day.
SELECT * REPLACE (timezone('UTC', event_timestamp) AS event_timestamp, timezone('UTC', ingested_at) AS ingested_at),
       timezone('UTC', event_timestamp)::DATE AS day,
       (predicted_caught = actual_caught)::INT AS correct
FROM (SELECT *, false AS in_baseline FROM inference_log
      UNION ALL BY NAME
      SELECT *, true AS in_baseline FROM baseline_log)
