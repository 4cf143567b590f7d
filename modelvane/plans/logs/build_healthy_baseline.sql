WITH per_column AS (
    SELECT day, column_name, count(*) AS n, avg(correct) AS accuracy_score, count(*) - count(x) AS missing
    FROM dated_cells
    WHERE model_version = 'glove_v1' AND is_double
    GROUP BY ALL
)
SELECT day, n, accuracy_score,
       max(missing) AS most_missing,
       coalesce(accuracy_score >= 0.85 AND 20 * most_missing <= n, false) AS is_healthy,
       if(is_healthy, n, 0) AS baseline_rows
FROM per_column
GROUP BY day, n, accuracy_score
