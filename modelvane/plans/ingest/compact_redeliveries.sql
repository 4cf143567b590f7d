SELECT play_id, model_version, event_timestamp, predicted_caught, actual_caught, ingested_at,
       count(*) OVER same AS deliveries,
       min(ingested_at) OVER same AS first_ingested_at,
       count(DISTINCT [actual_caught]) OVER same > 1 AS label_changed
FROM whole_log
WINDOW same AS (PARTITION BY play_id, model_version)
QUALIFY 1 = row_number() OVER (
    PARTITION BY play_id, model_version
    ORDER BY ingested_at DESC, event_timestamp DESC NULLS LAST, predicted_caught DESC NULLS LAST,
             actual_caught DESC NULLS LAST)
