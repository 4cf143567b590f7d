"""Inference log ingestion, validation and correction."""
