WITH days AS (
    SELECT day, column_name, 100 * avg(1 - present) AS percent_null FROM dated_cells GROUP BY ALL
)
SELECT own.*,
       median(earlier.percent_null) AS usual_percent,
       round(own.percent_null - usual_percent, 9) > 5 AS is_spike
FROM days AS own
LEFT JOIN days AS earlier ON earlier.column_name = own.column_name AND own.day - earlier.day BETWEEN 1 AND 7
GROUP BY own.day, own.column_name, own.percent_null
