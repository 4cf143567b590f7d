WITH latest AS (
    SELECT * FROM whole_log
    WHERE correct IS NOT NULL
    QUALIFY ingested_at = max(ingested_at) OVER (PARTITION BY play_id, model_version)
), outcomes AS (
    SELECT play_id, model_version, min(correct) = 1 AS is_right FROM latest GROUP BY ALL
), counts AS (
    SELECT a.model_version AS model_a, b.model_version AS model_b, count(*) AS n_plays,
           count(*) FILTER (a.is_right AND b.is_right) AS both_right,
           count(*) FILTER (a.is_right AND NOT b.is_right) AS only_a_right,
           count(*) FILTER (NOT a.is_right AND b.is_right) AS only_b_right,
           count(*) FILTER (NOT a.is_right AND NOT b.is_right) AS both_wrong
    FROM outcomes AS a JOIN outcomes AS b USING (play_id)
    WHERE a.model_version < b.model_version
    GROUP BY ALL
)
SELECT *, (only_a_right - only_b_right) ^ 2 / nullif(only_a_right + only_b_right, 0) AS mcnemar_statistic FROM counts
