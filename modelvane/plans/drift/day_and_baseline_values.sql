-- The double columns of each day of the log, and of the baseline as a null day.
SELECT day, column_name, x FROM grouped_cells WHERE is_double AND model_version = ':all' AND slice_key IS NULL
