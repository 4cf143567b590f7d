WITH classes AS (
    SELECT day, model_version, class,
           sum(correct) AS tp,
           count(*) FILTER (predicted_caught = class) AS predicted,
           count(*) FILTER (actual_caught = class) AS support
    FROM (SELECT *, unnest(list_distinct([predicted_caught, actual_caught])) AS class FROM dated_log)
    WHERE correct IS NOT NULL
    GROUP BY ALL
)
SELECT day::TIMESTAMP AS window_start, model_version,
       avg(tp / greatest(predicted, 1)) AS macro_precision,
       sum(support * tp / greatest(predicted, 1)) / sum(support) AS weighted_precision,
       avg(tp / greatest(support, 1)) AS macro_recall,
       sum(tp) / sum(support) AS weighted_recall,
       avg(2 * tp / (predicted + support)) AS macro_f1,
       sum(support * 2 * tp / (predicted + support)) / sum(support) AS weighted_f1
FROM classes
GROUP BY ALL
