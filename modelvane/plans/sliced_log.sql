-- Each dated row three times: unsliced, in its position's slice and in its stadium's.
SELECT *,
       unnest([NULL, 'fielder_position', 'stadium']) AS slice_key,
       unnest([NULL, fielder_position, stadium]) AS slice_value
FROM dated_log
