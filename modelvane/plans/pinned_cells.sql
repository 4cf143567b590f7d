-- The finite values of the double columns whose rule gives a range, with their bin in it.
SELECT cells.*, greatest(0, least(19, floor((x - min_value) / (max_value - min_value) * 20))) AS bin
FROM all_cells AS cells JOIN column_rules USING (column_name)
WHERE is_double AND x IS NOT NULL AND isfinite(min_value) AND isfinite(max_value) AND min_value < max_value
