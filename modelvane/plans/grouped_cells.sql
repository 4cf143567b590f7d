-- Each cell once per group of the daily monitor that it is in. The baseline has only pooled groups and no day.
WITH sliced AS (
    SELECT *,
           unnest([NULL, 'fielder_position', 'stadium']) AS slice_key,
           unnest([NULL, fielder_position, stadium]) AS slice_value
    FROM all_cells
    WHERE in_baseline OR day IS NOT NULL
)
SELECT * FROM sliced WHERE NOT in_baseline
UNION ALL
SELECT * REPLACE (':all' AS model_version, if(in_baseline, NULL, day) AS day) FROM sliced
