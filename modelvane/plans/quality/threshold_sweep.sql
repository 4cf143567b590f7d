WITH counts AS (
    SELECT model_version, cutoff::INT AS cutoff_percent,
           count(*) FILTER (p >= cutoff / 100 AND y = 1) AS tp, count(*) FILTER (p >= cutoff / 100 AND y = 0) AS fp,
           count(*) FILTER (p < cutoff / 100 AND y = 1) AS fn, count(*) FILTER (p < cutoff / 100 AND y = 0) AS tn
    FROM scored_rows, range(101) AS cutoffs(cutoff)
    GROUP BY ALL
)
SELECT *, (tp + tn) / (tp + fp + fn + tn) AS accuracy,
       row_number() OVER (PARTITION BY model_version ORDER BY tp + tn DESC, abs(cutoff_percent - 50), cutoff_percent)
           = 1 AS is_best
FROM counts
