"""Refresh all monitors defined in a settings table.

Each row has `monitor_name`, `table_name`, `timestamp_col`, `model_id_col`, `prediction_col`,
`label_col`, `granularities`, `slice_cols` and `baseline_table`. Settings are entered manually, so an invalid
row is reported and must not block the other monitors.
"""

from __future__ import annotations

import hashlib
import logging
import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegralType, StringType

from modelvane.functions.values import column
from modelvane.functions.windows import GRANULARITIES, common_granularity
from modelvane.monitor.metrics import TABLE_ROW
from modelvane.monitor.spec import InvalidMonitor, MonitorSpec
from modelvane.monitor.store import Monitor
from modelvane.operators.groups import SLICE_KEYS
from modelvane.session import run_concurrently, create_small_df
from modelvane.sources.catalog import Namespace

logger = logging.getLogger(__name__)

_QUALITY_SCHEMA = (
    "monitor_name string, granularity string, window_start timestamp, model_id string, "
    "slice_key string, slice_value string, count bigint, accuracy_score double"
)


@dataclass(frozen=True)
class MonitoredLog:
    """A log table that settings can reference. No distributions are computed for its key and free-text columns."""

    rows: DataFrame
    key_cols: Sequence[str] = ()
    text_cols: Sequence[str] = ()


@dataclass
class Fleet:
    """The valid monitors and the rejection reasons for invalid ones, both keyed by monitor name."""

    namespace: Namespace
    monitors: dict[str, Monitor] = field(default_factory=dict)
    rejected: dict[str, str] = field(default_factory=dict)

    @classmethod
    def from_settings(
        cls,
        namespace: Namespace,
        settings: DataFrame,
        logs: Mapping[str, MonitoredLog],
        data_dir: str | None = None,
    ) -> Fleet:
        """Build a fleet, validating each row of `settings` against its table in `logs`, stored in `data_dir`."""
        fleet = cls(namespace)
        for row in settings.toLocalIterator():
            try:
                fleet.monitors[row.monitor_name] = _monitor(
                    namespace, row, logs, data_dir
                )
            except InvalidMonitor as error:
                logger.warning("skipping monitor %r: %s", row.monitor_name, error)
                fleet.rejected[row.monitor_name] = str(error)
        return fleet

    def refresh(self) -> None:
        """Write each valid monitor's definition, profile and drift tables, and the `rejected_monitors` table."""
        rejected_df = create_small_df(
            self.namespace.spark,
            self.rejected.items(),
            "monitor_name string, reason string",
        )
        self.namespace.table("rejected_monitors").replace(rejected_df)
        tasks = (
            partial(finest.refresh, *covered)
            for finest, *covered in _group_by_shared_tallies(self.monitors.values())
        )
        run_concurrently(self.namespace.spark, *tasks)

    def quality(self) -> DataFrame:
        """Return the row count and accuracy per monitor, window, model and slice, from the saved profiles."""
        quality_df = create_small_df(self.namespace.spark, [], _QUALITY_SCHEMA)
        for name, monitor in self.monitors.items():
            model_metrics = monitor.profile.read().filter(
                f"column_name = '{TABLE_ROW}' AND NOT is_pooled"
            )
            keys = (
                F.lit(name),
                "granularity",
                "window.start",
                column(monitor.spec.model_id_col),
                *SLICE_KEYS,
            )
            quality_df = quality_df.union(
                model_metrics.select(*keys, "count", "accuracy_score")
            )
        return quality_df


def _group_by_shared_tallies(monitors: Iterable[Monitor]) -> list[list[Monitor]]:
    """Group monitors so that the first in each group covers the rest and the log is aggregated once per group."""

    def sort_key(monitor: Monitor) -> tuple[int, int]:
        return GRANULARITIES.index(
            common_granularity(monitor.spec.granularities)
        ), -len(monitor.spec.slice_expressions)

    groups = []
    for monitor in sorted(monitors, key=sort_key):
        if covering_group := next(
            (group for group in groups if group[0].covers(monitor)), None
        ):
            covering_group.append(monitor)
        else:
            groups.append([monitor])
    return groups


def _monitor(
    namespace: Namespace,
    row: Row,
    logs: Mapping[str, MonitoredLog],
    data_dir: str | None,
) -> Monitor:
    if row.table_name not in logs:
        raise InvalidMonitor(f"unknown table {row.table_name!r}")
    monitored_log = logs[row.table_name]
    log_df = monitored_log.rows
    spec = MonitorSpec(
        table=row.table_name,
        timestamp_col=row.timestamp_col,
        model_id_col=row.model_id_col,
        prediction_col=row.prediction_col,
        label_col=row.label_col,
        granularities=row.granularities or (),
        slices=row.slice_cols or (),
        name=_table_prefix(row.monitor_name),
        key_cols=[name for name in monitored_log.key_cols if name in log_df.columns],
        text_cols=[name for name in monitored_log.text_cols if name in log_df.columns],
    )
    for name in (spec.model_id_col, *spec.class_cols, *spec.slices):
        if name not in log_df.columns:
            raise InvalidMonitor(f"unknown column {name!r}")
        if not isinstance(
            log_df.schema[name].dataType, StringType | IntegralType | BooleanType
        ):
            raise InvalidMonitor(f"column {name!r} is not text, integer or boolean")
    spec.validate(log_df)
    baseline_df = _baseline(row, spec, logs)
    spec = (
        spec
        if baseline_df is None
        else replace(spec, baseline_table=row.baseline_table)
    )
    return Monitor(namespace, spec, log_df, baseline_df, data_dir)


def _baseline(
    row: Row, spec: MonitorSpec, logs: Mapping[str, MonitoredLog]
) -> DataFrame | None:
    """Return the baseline, or None if missing or invalid. It only adds comparisons, so the monitor can still run."""
    if row.baseline_table is None:
        return None
    try:
        if row.baseline_table not in logs:
            raise InvalidMonitor(f"unknown table {row.baseline_table!r}")
        spec.validate(logs[row.table_name].rows, logs[row.baseline_table].rows)
    except InvalidMonitor as error:
        logger.warning(
            "monitor %r runs without its baseline: %s", row.monitor_name, error
        )
        return None
    return logs[row.baseline_table].rows


def _table_prefix(monitor_name: str) -> str:
    """Return the name if it is a valid catalog identifier, otherwise sanitize it and append a hash for uniqueness."""
    sanitized = re.sub(r"[^a-z0-9_]", "_", monitor_name.lower())[:64]
    if monitor_name and sanitized == monitor_name:
        return monitor_name
    return f"{sanitized}_{hashlib.sha256(monitor_name.encode()).hexdigest()[:12]}"
