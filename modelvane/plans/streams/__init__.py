"""Streaming jobs that update tables as predictions arrive."""
