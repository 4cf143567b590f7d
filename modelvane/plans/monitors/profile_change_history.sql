WITH keyed AS (
    SELECT *, [slice_key, slice_value, column_name] AS place FROM profile_rows
), pairs AS (
    SELECT own, other, 'CONSECUTIVE' AS drift_type
    FROM keyed AS own
    JOIN keyed AS other
        ON own.place IS NOT DISTINCT FROM other.place AND own.model_version = other.model_version
        AND own.day = other.day + 1
    UNION ALL
    SELECT own, other, 'BASELINE'
    FROM keyed AS own JOIN keyed AS other ON own.place IS NOT DISTINCT FROM other.place
    WHERE own.log_type = 'INPUT' AND other.log_type = 'BASELINE'
)
SELECT own.day::TIMESTAMP AS window_start, own.model_version, own.slice_key, own.slice_value, own.column_name,
       drift_type,
       own.count - other.count AS count_delta,
       own.percent_null - other.percent_null AS percent_null_delta,
       own.avg - other.avg AS avg_delta,
       own.accuracy_score - other.accuracy_score AS accuracy_score_delta
FROM pairs
