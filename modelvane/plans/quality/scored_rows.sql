-- The log's rows with a probability `p` and a binary label `y`.
SELECT day, model_version, caught_probability AS p, actual_caught AS y
FROM whole_log
WHERE caught_probability BETWEEN 0 AND 1 AND actual_caught IN (0, 1)
