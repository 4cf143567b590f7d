"""Lightweight models trained on an inference log or its baseline to evaluate or repair the log."""
