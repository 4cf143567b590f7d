SELECT play_id, model_version, ingested_at, actual_caught AS old_label, final_label AS actual_caught, update_id
FROM relabeled_rows
