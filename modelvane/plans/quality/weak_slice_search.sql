WITH plays AS (
    SELECT model_version, stadium, fielder_position, 1 - correct AS error,
           if(isfinite(launch_speed), floor(launch_speed / 10), NULL)::BIGINT AS speed_band,
           if(isfinite(hang_time), floor(hang_time), NULL)::BIGINT AS hang_band
    FROM whole_log
    WHERE correct IS NOT NULL
), slices AS (
    SELECT model_version, stadium, fielder_position, speed_band, hang_band, count(*) AS n, sum(error)::BIGINT AS errors,
           4 - bit_count(grouping(stadium, fielder_position, speed_band, hang_band)) AS conditions
    FROM plays
    GROUP BY model_version, CUBE (stadium, fielder_position, speed_band, hang_band)
), weak AS (
    SELECT part.*, part.errors / part.n AS error_rate, model.errors / model.n AS model_error_rate
    FROM slices AS part JOIN slices AS model ON model.model_version = part.model_version AND model.conditions = 0
    WHERE part.conditions BETWEEN 1 AND 3
      AND part.conditions
          = list_count([part.stadium, part.fielder_position, part.speed_band::TEXT, part.hang_band::TEXT])
      AND part.n >= 20 AND 200 * part.n >= model.n AND 2 * part.errors * model.n > 3 * model.errors * part.n
)
SELECT * EXCLUDE (conditions)
FROM weak AS own
WHERE NOT EXISTS (
    SELECT 1 FROM weak AS wider
    WHERE wider.model_version = own.model_version AND wider.conditions < own.conditions
      AND (wider.stadium IS NULL OR wider.stadium = own.stadium)
      AND (wider.fielder_position IS NULL OR wider.fielder_position = own.fielder_position)
      AND (wider.speed_band IS NULL OR wider.speed_band = own.speed_band)
      AND (wider.hang_band IS NULL OR wider.hang_band = own.hang_band))
