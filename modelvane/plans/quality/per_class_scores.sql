SELECT * EXCLUDE (slice_key, slice_value) FROM hit_type_scores WHERE slice_key IS NULL
