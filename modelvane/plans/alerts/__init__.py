"""Alert evaluation, backtesting, incident grouping and root cause analysis."""
