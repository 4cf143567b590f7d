WITH slices AS (
    SELECT slice_key, slice_value,
           count(*) FILTER (day < '2025-05-29') AS n_before, count(*) FILTER (day >= '2025-05-29') AS n_after,
           avg(correct) FILTER (day < '2025-05-29') AS accuracy_before,
           avg(correct) FILTER (day >= '2025-05-29') AS accuracy_after
    FROM sliced_log
    WHERE correct IS NOT NULL AND slice_key IS NOT NULL
    GROUP BY ALL
)
SELECT *,
       (n_after / sum(n_after) OVER whole - n_before / sum(n_before) OVER whole)
           * coalesce(accuracy_before, accuracy_after) AS mix_effect,
       n_after / sum(n_after) OVER whole * coalesce(accuracy_after - accuracy_before, 0) AS rate_effect
FROM slices
WINDOW whole AS (PARTITION BY slice_key)
QUALIFY sum(n_before) OVER whole > 0 AND sum(n_after) OVER whole > 0
