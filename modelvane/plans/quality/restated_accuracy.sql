SELECT day, model_version, count(*) AS n,
       count(correct) AS labeled_before, count(predicted_caught = final_label) AS labeled_after,
       avg(correct) AS accuracy_before, avg((predicted_caught = final_label)::INT) AS accuracy_after,
       (accuracy_before < 0.85) <> (accuracy_after < 0.85) AS alert_changed
FROM relabeled_rows
WHERE day IS NOT NULL
GROUP BY day, model_version
