WITH counting AS (
    SELECT * REPLACE (timezone('UTC', calibrated_at) AS calibrated_at)
    FROM sensor_calibrations
    WHERE calibrated_at IS NOT NULL
    QUALIFY calibration_id = max(calibration_id) OVER (PARTITION BY sensor_id, calibrated_at)
), periods AS (
    SELECT *, lead(calibrated_at, 1, 'infinity') OVER (PARTITION BY sensor_id ORDER BY calibrated_at) AS ends_at
    FROM counting
), means AS (
    SELECT periods.* EXCLUDE (ends_at), count(launch_speed) AS n, avg(launch_speed) AS avg_launch_speed
    FROM periods
    LEFT JOIN dated_log AS log ON log.sensor_id = periods.sensor_id AND isfinite(launch_speed)
        AND event_timestamp >= calibrated_at AND event_timestamp < ends_at
    GROUP BY ALL
)
SELECT *, lag(avg_launch_speed) OVER (PARTITION BY sensor_id ORDER BY calibrated_at) AS previous_avg,
       avg_launch_speed - previous_avg AS shift
FROM means
