"""Refreshing, reading, rebuilding and deleting monitors."""
