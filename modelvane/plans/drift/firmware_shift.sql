WITH changes AS (
    SELECT *, 1 / (1 / n + 1 / lag(n) OVER (PARTITION BY sensor_id ORDER BY calibrated_at)) AS weight
    FROM recalibration_effect
)
SELECT firmware, count(*) AS calibrations, sum(n)::BIGINT AS n, sum(weight * shift) / sum(weight) AS shift
FROM changes
WHERE shift IS NOT NULL
GROUP BY firmware
