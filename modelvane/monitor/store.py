"""Define, refresh and delete a monitor and its tables."""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelvane.functions.windows import to_utc_date
from modelvane.monitor import metrics, sharing
from modelvane.monitor.metrics import BASELINE
from modelvane.monitor.spec import MonitorSpec
from modelvane.monitor.tallies import Tallies
from modelvane.session import materialize, run_concurrently, create_small_df
from modelvane.sources.catalog import Namespace, Table
from modelvane.sources.partitioned import DAY_COL, MINUTE_COL, RewritableTable
from modelvane.sources.tables import read_table

# Suffixes of a monitor's tables. The definition is dropped last so that an interrupted deletion can be retried.
_TABLES = (
    "profile_metrics",
    "drift_metrics",
    "tallies",
    "alerts",
    "validation",
    "monitor",
)


def monitor_tables(namespace: Namespace, name: str) -> list[Table]:
    """Return every table that the named monitor may have written."""
    return [namespace.table(f"{name}_{suffix}") for suffix in _TABLES]


@dataclass(frozen=True)
class Monitor:
    """A monitor whose tables are stored in `namespace`.

    Unless `log` or `baseline` is supplied, the tables named in the spec are read from `data_dir` if set, or else
    from the monitor's own schema. A refresh recomputes the full history and overwrites the stored results, so it
    is idempotent. A failed refresh leaves the previous metrics in place.
    """

    namespace: Namespace
    spec: MonitorSpec
    log: DataFrame | None = None
    baseline: DataFrame | None = None
    data_dir: str | None = None

    @classmethod
    def find(cls, namespace: Namespace, name: str) -> Monitor | None:
        """Return the monitor saved under `name`, possibly by an earlier process, or None if there is none."""
        definition = namespace.table(f"{name}_monitor").marks()
        return (
            cls(
                namespace,
                MonitorSpec.from_json(definition["spec"]),
                data_dir=definition["data_dir"],
            )
            if definition
            else None
        )

    @classmethod
    def load(cls, namespace: Namespace, name: str) -> Monitor:
        if (monitor := cls.find(namespace, name)) is None:
            raise LookupError(f"{namespace} has no monitor named {name!r}")
        return monitor

    @property
    def source(self) -> Table:
        return self.namespace.table(self.spec.table)

    @property
    def profile(self) -> RewritableTable:
        return self._metric_table("profile_metrics")

    @property
    def drift(self) -> RewritableTable:
        return self._metric_table("drift_metrics")

    @property
    def tallies(self) -> Table:
        """The table of partial aggregates, maintained only by incremental refreshes."""
        return self._table("tallies")

    @property
    def alerts(self) -> Table:
        return self._table("alerts")

    def define(self) -> None:
        """Validate the spec against the log and baseline, and save it to `<name>_monitor` for later runs."""
        self.spec.validate(*self.inputs())
        table = self._table("monitor")
        definition = {"spec": self.spec.to_json(), "data_dir": self.data_dir}
        if table.marks() != definition:
            table.replace(
                create_small_df(
                    table.spark, [definition.values()], "spec string, data_dir string"
                ),
                definition,
            )

    def copied_into_schema(self) -> Monitor:
        """Copy the log and baseline into the namespace under the monitor's name, and return a monitor on the copies."""
        log, baseline = self.inputs()
        self.spec.validate(log, baseline)
        name = self.spec.monitor_name
        spec = replace(
            self.spec,
            table=name,
            baseline_table=None if baseline is None else f"{name}_baseline",
        )
        self.tallies.drop()
        self.namespace.table(spec.table).replace(log)
        if baseline is not None:
            self.namespace.table(spec.baseline_table).replace(baseline)
        return Monitor(self.namespace, spec)

    def covers(self, other: Monitor) -> bool:
        """Return whether `other` reads the same log and its groups can be rolled up from this monitor's."""
        is_same_log = self.log is other.log and (self.namespace, self.data_dir) == (
            other.namespace,
            other.data_dir,
        )
        return is_same_log and sharing.covers(self.spec, other.spec)

    def refresh(self, *covered_monitors: Monitor) -> None:
        """Save the definition and overwrite both metric tables. Drift bins are derived from the profile's ranges.

        Monitors that this one `covers` can be refreshed along with it, sharing the same log scans.
        """
        if not all(map(self.covers, covered_monitors)):
            raise ValueError(
                f"the monitor {self.spec.monitor_name} can refresh only monitors that it covers"
            )
        log, baseline = self.inputs()
        resolved_monitor = replace(self, log=log, baseline=baseline)
        resolved_monitor.define()
        tallies = metrics.profile_tallies(log, self.spec)
        tallies = replace(tallies, summaries=materialize(tallies.summaries))

        def refresh_drift() -> None:
            pinned_monitor = resolved_monitor._pinned(tallies.summaries)
            shared = (
                sharing.SharedTallies.count(log, pinned_monitor.spec, tallies)
                if covered_monitors
                else None
            )
            covered_tasks = (
                partial(monitor._refresh_from, shared) for monitor in covered_monitors
            )
            run_concurrently(
                self.namespace.spark,
                lambda: pinned_monitor.refresh_drift(shared and shared.tallies),
                *covered_tasks,
            )

        run_concurrently(
            self.namespace.spark,
            lambda: resolved_monitor.refresh_profile(tallies),
            refresh_drift,
        )

    def rebuild(self, df: DataFrame) -> None:
        """Overwrite the log's data and schema with `df` and refresh, so that no stale results remain."""
        self.spec.validate(*replace(self, log=df).inputs())
        for stale_table in (self.tallies, self.alerts, self._table("validation")):
            stale_table.drop()
        replace(self, log=self.source.replace(df)).refresh()

    def refresh_profile(self, tallies: Tallies | None = None) -> DataFrame:
        """Overwrite the profile table and return its rows."""
        log, baseline = self.inputs()
        return self.profile.replace(
            metrics.profile_metrics(log, self.spec, baseline, tallies)
        )

    def refresh_drift(self, tallies: Tallies | None = None) -> DataFrame:
        """Overwrite the drift table and return its rows."""
        log, baseline = self.inputs()
        return self.drift.replace(
            metrics.drift_metrics(log, self.spec, baseline, tallies)
        )

    def refresh_baseline_profile(self) -> DataFrame:
        """Recompute only the baseline's profile rows. Use this after the baseline changes."""
        log, baseline = self.inputs(needs_baseline=True)
        profile_df = metrics.baseline_profile_metrics(log, self.spec, baseline)
        return _replace_baseline_rows(self.profile, profile_df, "log_type")

    def refresh_baseline_drift(self) -> DataFrame:
        """Recompute only the drift against the baseline. Use this after the baseline changes."""
        log, baseline = self.inputs(needs_baseline=True)
        drift_df = metrics.drift_metrics(log, self.spec, baseline, consecutive=False)
        return _replace_baseline_rows(self.drift, drift_df, "drift_type")

    def delete(self, drop_source: bool = False) -> None:
        """Drop the definition and all result tables, plus the log if `drop_source`. Missing tables are ignored."""
        source_tables = (
            [self.source, self.source.beside("validation")] if drop_source else []
        )
        for table in (
            *source_tables,
            *monitor_tables(self.namespace, self.spec.monitor_name),
        ):
            table.drop()

    def inputs(
        self, needs_baseline: bool = False
    ) -> tuple[DataFrame, DataFrame | None]:
        """Return the log and the baseline, which is None if the monitor has none."""
        log = self._read(self.spec.table) if self.log is None else self.log
        baseline = self.baseline
        if baseline is None and self.spec.baseline_table:
            baseline = self._read(self.spec.baseline_table)
        if baseline is None and needs_baseline:
            raise ValueError(f"the monitor of {self.spec.table} has no baseline")
        return log, baseline

    def _pinned(self, summaries: DataFrame) -> Monitor:
        """Return a copy of this monitor with bins pinned to the ranges in the log's `summaries` and the baseline."""
        log, baseline = self.inputs()
        return replace(
            self,
            spec=self.spec.pinned_to(
                metrics.monitor_grids(log, self.spec, baseline, summaries)
            ),
        )

    def _refresh_from(self, shared: sharing.SharedTallies) -> None:
        self.define()
        pinned_monitor = self._pinned(shared.tallies.summaries)
        tallies = shared.narrowed_to(pinned_monitor.spec)
        self.refresh_profile(tallies)
        pinned_monitor.refresh_drift(tallies)

    def _read(self, name: str) -> DataFrame:
        spark = self.namespace.spark
        df = (
            self.namespace.table(name).read()
            if self.data_dir is None
            else read_table(spark, self.data_dir, name)
        )
        return df.drop(DAY_COL, MINUTE_COL)

    def _table(self, suffix: str) -> Table:
        return self.namespace.table(f"{self.spec.monitor_name}_{suffix}")

    def _metric_table(self, suffix: str) -> RewritableTable:
        return RewritableTable.by_month_of(
            self._table(suffix), to_utc_date(F.col("window.start"))
        )


def _replace_baseline_rows(
    table: RewritableTable, df: DataFrame, type_col: str
) -> DataFrame:
    if table.recover():
        df = df.unionByName(
            table.read().filter(F.col(type_col) != BASELINE), allowMissingColumns=True
        )
    return table.replace(df).filter(F.col(type_col) == BASELINE)
