WITH known AS (
    SELECT *, day + 1 + days_waited AS cutoff, row_number() OVER () AS copy
    FROM dated_log, (VALUES (0), (1), (3), (7)) AS waits(days_waited)
    WHERE ingested_at < cutoff
), labeled AS (
    SELECT known.*, if(update_id IS NULL, known.actual_caught, verdict.actual_caught) AS known_label
    FROM known
    LEFT JOIN label_updates AS verdict ON verdict.play_id = known.play_id AND timezone('UTC', labeled_at) < cutoff
    QUALIFY row_number() OVER (PARTITION BY copy ORDER BY labeled_at DESC, update_id DESC) = 1
)
SELECT day, model_version, days_waited, count(*) AS n, count(predicted_caught = known_label) AS labeled,
       avg((predicted_caught = known_label)::INT) AS accuracy_score, accuracy_score < 0.85 AS triggered
FROM labeled
GROUP BY day, model_version, days_waited
