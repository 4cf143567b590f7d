"""Synthetic data generation and fault injection for testing monitors."""
