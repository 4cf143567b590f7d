SELECT * EXCLUDE (day, model_version) FROM profile_rows WHERE log_type = 'BASELINE'
