WITH usable AS (
    SELECT timezone('UTC', scored_at)::DATE AS day, model_id, class_scores AS scores,
           scores[list_position(['grounder', 'liner', 'fly', 'popup', 'bunt'], actual_type)] AS own
    FROM trajectory_log
    WHERE len(class_scores) = 5 AND len([score FOR score IN class_scores IF score BETWEEN 0 AND 1]) = 5
)
SELECT day, model_id, count(*) AS n,
       avg(-ln(greatest(own, 1e-15))) AS log_loss,
       avg(list_sum([score ^ 2 FOR score IN scores]) - own ^ 2 + (1 - own) ^ 2) AS brier_score,
       avg((len([score FOR score IN scores IF score >= own]) <= 2)::INT) AS top2_accuracy,
       avg(list_max(scores)) AS mean_confidence
FROM usable
WHERE day IS NOT NULL AND own IS NOT NULL
GROUP BY ALL
