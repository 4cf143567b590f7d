"""Drift between days, model versions and the baseline."""
