WITH listed AS (
    SELECT *,
           [nullif(x, 'nan'::DOUBLE)
               FOR x IN [launch_speed, hang_time, spray_angle, hit_distance, fielder_start_distance]] AS given,
           [50, 1, -50, 50, '-inf'::DOUBLE] AS low,
           [122, 7, 50, 450, 130] AS high
    FROM whole_log
), limited AS (
    SELECT *, [CASE WHEN given[i] < low[i] THEN low[i] WHEN given[i] > high[i] THEN high[i] ELSE given[i] END
               FOR i IN range(1, 6)] AS kept
    FROM listed
)
SELECT play_id, model_version, ingested_at, kept[1] AS launch_speed, kept[2] AS hang_time, kept[3] AS spray_angle,
       kept[4] AS hit_distance, kept[5] AS fielder_start_distance,
       len([i FOR i IN range(1, 6) IF kept[i] <> given[i]])::INT AS moved
FROM limited
