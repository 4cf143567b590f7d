"""Recompute only the windows of a monitor's metric tables that are affected by changed day partitions.

Each metric table records the partition directories of the day-partitioned table it was computed from. A day has
changed if its directory now differs, regardless of how many runs or interruptions occurred in between.
"""

from __future__ import annotations

import calendar
import hashlib
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelvane.functions.values import any_of, holds
from modelvane.functions.windows import MONTH, WEEK, to_utc_date
from modelvane.monitor import metrics
from modelvane.monitor.spec import MonitorSpec
from modelvane.monitor.store import Monitor
from modelvane.sources.partitioned import DAY_COL, UNDATED_PARTITION, RewritableTable


def refresh_changed_days(monitor: Monitor, log_table: RewritableTable) -> None:
    """Produce the same tables as a full refresh, reading only the days around rewritten partitions of `log_table`.

    Unpinned bins depend on the log's min and max values. If those have changed, all drift metrics are recomputed.
    """
    partition_dirs = log_table.folders()
    spec = monitor.spec
    log, baseline = monitor.inputs()

    def read_days(days: Collection[str]) -> DataFrame:
        return log_table.read_partitions(days).drop(DAY_COL)

    revision = Revision(spec, baseline, partition_dirs)
    revision.apply(
        monitor.profile,
        lambda days: metrics.profile_metrics(read_days(days), spec, baseline),
    )
    pinned_spec = spec.pinned_to(
        metrics.monitor_grids(log, spec, summaries=monitor.profile.read())
    )
    revision = Revision(pinned_spec, baseline, partition_dirs)
    revision.apply(
        monitor.drift,
        lambda days: metrics.drift_metrics(read_days(days), pinned_spec, baseline),
        looks_back=True,
    )


@dataclass(frozen=True)
class Revision:
    """The inputs a metric table depends on: the spec, the baseline, and the partition directory of each day."""

    spec: MonitorSpec
    baseline: DataFrame | None
    days: Mapping[str, str]

    def apply(
        self,
        table: RewritableTable,
        compute: Callable[[set[str]], DataFrame],
        looks_back: bool = False,
    ) -> None:
        """Update `table` if it is stale, using `compute` to get the metrics for a set of days.

        With `looks_back`, a window's metrics also depend on the preceding window. A change to the spec or to
        the baseline's files overwrites the whole table.
        """
        baseline_fingerprint = (
            None
            if self.baseline is None
            else sorted(self.baseline.inputFiles()) or self.baseline.semanticHash()
        )
        digest = hashlib.sha256(
            repr([self.spec.to_json(), baseline_fingerprint]).encode()
        ).hexdigest()
        new_state = {"settings": digest, "days": self.days}
        saved_state = table.marks()
        if saved_state.get("settings") != digest:
            table.replace(compute(set(self.days)), new_state)
            return
        changed_days = {
            date.fromisoformat(day)
            for day, _ in self.days.items() ^ saved_state["days"].items()
            if day != UNDATED_PARTITION
        }
        if not changed_days:
            return

        step = timedelta(days=looks_back)
        required_days = set()
        stale_days = {}
        for granularity in self.spec.distinct_granularities:
            stale_days[granularity] = _expand_to_adjacent_windows(
                changed_days, granularity, step
            )
            required_days |= _expand_to_adjacent_windows(
                stale_days[granularity], granularity, -step
            )
        start_date = to_utc_date(F.col("window.start"))
        is_stale = holds(
            any_of(
                (F.col("granularity") == grain) & start_date.isin(days)
                for grain, days in stale_days.items()
            )
        )
        months = {
            str(day.replace(day=1)) for days in stale_days.values() for day in days
        }
        recomputed_df = compute(set(map(str, required_days))).filter(is_stale)
        unchanged_df = (
            table.read_partitions(months).filter(~is_stale).drop(table.partition_col)
        )
        table.rewrite(recomputed_df.unionByName(unchanged_df), months, new_state)


def _expand_to_adjacent_windows(
    days: set[date], granularity: str, step: timedelta
) -> set[date]:
    """Return all days in the windows containing `days`, and in the adjacent windows one `step` away."""
    covered_days = {day for anchor in days for day in _window_days(anchor, granularity)}
    return covered_days | {
        day
        for anchor in covered_days
        for day in _window_days(anchor + step, granularity)
    }


def _window_days(day: date, granularity: str) -> list[date]:
    """Return the days in the window containing `day`. Sub-daily windows are recomputed a whole day at a time."""
    first_day, n_days = day, 1
    if granularity == WEEK:
        first_day, n_days = day - timedelta(day.weekday()), 7
    elif granularity == MONTH:
        first_day, n_days = (
            day.replace(day=1),
            calendar.monthrange(day.year, day.month)[1],
        )
    return [first_day + timedelta(offset) for offset in range(n_days)]
