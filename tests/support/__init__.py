"""Test data, comparison helpers and brute-force reference implementations of the jobs."""
