"""Readers and writers for input tables, raw JSON lines and catalog tables."""
