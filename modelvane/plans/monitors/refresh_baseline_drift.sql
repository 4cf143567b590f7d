SELECT * EXCLUDE (chi_sq_statistic, chi_sq_dof) FROM drift_rows WHERE drift_type = 'BASELINE'
