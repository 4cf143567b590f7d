SELECT day, model AS model_version, slice_key, slice_value, actual_caught, predicted_caught, count(*) AS n
FROM (SELECT *, unnest([model_version, ':all']) AS model FROM sliced_log)
WHERE correct IS NOT NULL
GROUP BY ALL
