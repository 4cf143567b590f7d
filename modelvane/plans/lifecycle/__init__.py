"""Monitor lifecycle jobs that span multiple runs."""
