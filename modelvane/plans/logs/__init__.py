"""Inference log publishing and inspection."""
