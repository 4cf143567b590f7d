WITH numbers AS (
    SELECT day, model_version, column_name, x FROM dated_cells WHERE column_name NOT IN ('fielder_position', 'stadium')
    UNION ALL
    SELECT day, model_version, 'sensor_id', sensor_id FROM dated_log
), readings AS (
    SELECT day, column_name, unnest(['count', 'percent_null', 'avg', 'min', 'max']) AS metric,
           unnest([count(x), 100 * avg((x IS NULL)::INT), avg(x), min(x), max(x)]) AS reading
    FROM numbers
    GROUP BY day, model_version, column_name
    UNION ALL
    SELECT day, ':table', unnest(['count', 'accuracy_score']), unnest([count(*), avg(correct)])
    FROM dated_log
    GROUP BY day, model_version
)
SELECT rule_name, day,
       CASE direction WHEN 'below' THEN min(reading) WHEN 'above' THEN max(reading) END AS value,
       threshold,
       CASE WHEN isnan(threshold) THEN NULL
            WHEN direction = 'below' THEN round(value, 9) < threshold
            ELSE round(value, 9) > threshold END AS triggered,
       day = max(day) OVER () AS is_latest
FROM alert_rules CROSS JOIN (SELECT DISTINCT day FROM readings) LEFT JOIN readings USING (day, column_name, metric)
GROUP BY rule_name, day, direction, threshold
