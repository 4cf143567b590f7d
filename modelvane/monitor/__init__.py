"""Monitors: the configuration for a log table, and the profile and drift tables maintained for it."""

from modelvane.monitor.spec import InvalidMonitor, MonitorSpec
from modelvane.monitor.store import Monitor

__all__ = ["InvalidMonitor", "Monitor", "MonitorSpec"]
