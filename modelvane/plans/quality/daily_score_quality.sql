-- The ROC area from the positives' sum of mid-ranks.
WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY day, model_version ORDER BY p)
                  + (count(*) OVER (PARTITION BY day, model_version, p) - 1) / 2 AS mid_rank
    FROM scored_rows
    WHERE day IS NOT NULL
)
SELECT day, model_version, count(*) AS n,
       avg(-ln(greatest(if(y = 1, p, 1 - p), 1e-15))) AS log_loss,
       avg((p - y) ^ 2) AS brier_score,
       (sum(y * mid_rank) - sum(y) * (sum(y) + 1) / 2) / nullif(sum(y) * sum(1 - y), 0) AS roc_auc
FROM ranked
GROUP BY ALL
