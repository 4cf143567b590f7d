WITH stages(stage, is_grown, is_edited) AS (
    VALUES ('backfilled', false, false), ('grown', true, false), ('edited', true, true), ('alerted', true, true)
), groups AS (
    SELECT stage, is_edited, day, struct_pack(slice_key, slice_value) AS slice,
           struct_pack(model_version, is_pooled := grouping(model_version)) AS model, avg(correct) AS accuracy
    FROM stages JOIN sliced_log
        ON (is_grown OR ingested_at < '2025-06-05') AND (is_edited OR slice_key IS DISTINCT FROM 'stadium')
    GROUP BY stage, is_edited, day, slice_key, slice_value, ROLLUP (model_version)
), usual_slices AS (
    SELECT DISTINCT struct_pack(slice_key, slice_value) AS slice
    FROM (SELECT unnest([NULL, 'fielder_position', 'stadium']) AS slice_key,
                 unnest([NULL, fielder_position, stadium]) AS slice_value
          FROM baseline_log)
), paired AS (
    SELECT *, lag(day) OVER (PARTITION BY stage, slice, model ORDER BY day) = day - 1 AS follows,
           is_edited AND list_contains((SELECT list(to_json(slice)) FROM usual_slices), to_json(slice)) AS is_usual,
           day = max(day) OVER (PARTITION BY stage) AS is_latest
    FROM groups
)
SELECT stage,
       (SELECT count(*) FROM whole_log WHERE stages.is_grown OR ingested_at < '2025-06-05') AS source_rows,
       true AS has_state, count(day) AS n_groups, count(*) FILTER (follows) AS consecutive_pairs,
       if(stages.is_edited, (SELECT count(*) FROM usual_slices), 0) AS baseline_slices,
       count(*) FILTER (is_usual) AS baseline_pairs,
       min(accuracy) FILTER (is_latest AND slice.slice_key IS NULL) AS latest_accuracy
FROM stages LEFT JOIN paired USING (stage)
GROUP BY stage, stages.is_grown, stages.is_edited
UNION ALL
SELECT 'deleted', count(*), false, NULL, NULL, NULL, NULL, NULL FROM whole_log
