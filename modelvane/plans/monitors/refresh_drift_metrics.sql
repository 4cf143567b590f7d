SELECT * FROM drift_rows WHERE drift_type = 'CONSECUTIVE'
