WITH waits AS (
    SELECT day, (epoch_us(labeled_at) - epoch_us(event_timestamp)) / 3.6e9 AS hours,
           100 * row_number() OVER (PARTITION BY day ORDER BY hours NULLS LAST) AS percent_rows,
           count(hours) OVER (PARTITION BY day) AS size, actual_caught
    FROM dated_log
    LEFT JOIN (SELECT play_id, min(labeled_at) AS labeled_at
               FROM label_updates
               WHERE actual_caught IS NOT NULL
               GROUP BY play_id) USING (play_id)
)
SELECT day, count(*) AS n, count(hours) AS judged_rows,
       count(*) FILTER (hours IS NULL AND actual_caught IS NULL) AS waiting_rows,
       min(hours) FILTER (percent_rows >= 50 * size) AS p50_hours,
       min(hours) FILTER (percent_rows >= 90 * size) AS p90_hours
FROM waits
GROUP BY day
