WITH seen AS (
    SELECT DISTINCT day,
           unnest([NULL, 'model_version', 'stadium', 'sensor_id']) AS slice_key,
           unnest([NULL, model_version, stadium, sensor_id::TEXT]) AS slice_value
    FROM dated_log
), calendar AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM seen
), silent AS (
    SELECT calendar.day, slice_key, slice_value
    FROM calendar, (SELECT DISTINCT slice_key, slice_value FROM seen WHERE slice_key IS NULL OR slice_value IS NOT NULL)
    EXCEPT
    SELECT * FROM seen
), numbered AS (
    SELECT *, day - (row_number() OVER (PARTITION BY slice_key, slice_value ORDER BY day))::INT AS run FROM silent
)
SELECT slice_key, slice_value, min(day) AS first_day, max(day) AS last_day, count(*)::INT AS days,
       CASE WHEN min(day) = (SELECT min(day) FROM calendar) THEN 'leading'
            WHEN max(day) = (SELECT max(day) FROM calendar) THEN 'trailing'
            ELSE 'inner' END AS gap_kind
FROM numbered
GROUP BY slice_key, slice_value, run
