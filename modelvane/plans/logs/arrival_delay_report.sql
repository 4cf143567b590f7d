WITH delays AS (
    SELECT day, ingested_at, (epoch_us(ingested_at) - epoch_us(event_timestamp)) / 1e6 AS delay,
           100 * row_number() OVER (PARTITION BY day ORDER BY delay) AS percent_rows,
           count(*) OVER (PARTITION BY day) AS size
    FROM dated_log
)
SELECT day,
       count(*) AS n,
       count(*) FILTER (ingested_at::DATE > day) AS late_rows,
       count(*) FILTER (delay < 0) AS early_rows,
       min(delay) FILTER (percent_rows >= 50 * size) AS p50_seconds,
       min(delay) FILTER (percent_rows >= 99 * size) AS p99_seconds,
       max(delay) AS max_seconds
FROM delays
GROUP BY day
