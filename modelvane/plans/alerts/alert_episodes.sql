WITH breaches AS (
    SELECT model_version, slice_key, slice_value, day, avg(correct) AS accuracy, sum(1 - correct) AS errors
    FROM sliced_log
    GROUP BY ALL
    HAVING accuracy < 0.85
), marked AS (
    SELECT *, (lag(day) OVER series IS DISTINCT FROM day - 1)::INT AS begins
    FROM breaches
    WINDOW series AS (PARTITION BY model_version, slice_key, slice_value ORDER BY day)
)
SELECT model_version, slice_key, slice_value, min(day) AS first_day, max(day) AS last_day, count(*)::INT AS days,
       min(accuracy) AS worst_accuracy, sum(errors)::BIGINT AS errors,
       max(day) = (SELECT max(day) FROM dated_log) AS is_open
FROM (SELECT *, sum(begins) OVER (PARTITION BY model_version, slice_key, slice_value ORDER BY day) AS episode
      FROM marked)
GROUP BY model_version, slice_key, slice_value, episode
