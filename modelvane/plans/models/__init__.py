"""Scoring, data cleaning and model training on the inference log."""
