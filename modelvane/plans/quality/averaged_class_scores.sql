SELECT day, model_id, slice_key, slice_value,
       sum(tp + fn)::BIGINT AS n,
       sum(tp) / sum(tp + fn) AS accuracy_score,
       avg(coalesce("precision", 0)) AS macro_precision,
       avg(coalesce(recall, 0)) AS macro_recall,
       avg(f1) AS macro_f1,
       sum(coalesce("precision", 0) * (tp + fn)) / sum(tp + fn) AS weighted_precision,
       sum(coalesce(recall, 0) * (tp + fn)) / sum(tp + fn) AS weighted_recall,
       sum(f1 * (tp + fn)) / sum(tp + fn) AS weighted_f1
FROM hit_type_scores
GROUP BY ALL
