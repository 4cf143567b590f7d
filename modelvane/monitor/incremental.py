"""Incremental metrics that process only the rows loaded since the last refresh.

The log must be append-only. Both event times and load times may be arbitrarily late: a row that arrives with a
load time at or before the high-water mark is detected from the log's row count, and its day is reprocessed.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelvane.functions.values import column, holds
from modelvane.functions.windows import parse_timestamp, to_utc_date
from modelvane.monitor import metrics
from modelvane.monitor.revision import Revision
from modelvane.monitor.spec import MonitorSpec
from modelvane.monitor.store import Monitor
from modelvane.monitor.tallies import FINE_START, Tallies
from modelvane.operators.groups import by_day
from modelvane.operators.histograms import fit_bin_specs
from modelvane.operators.profile import merge_summaries, summarize, with_metrics
from modelvane.session import materialize, run_concurrently
from modelvane.sources.catalog import Table
from modelvane.sources.partitioned import (
    UNDATED_PARTITION,
    RewritableTable,
    partition_name,
)


@dataclass(frozen=True)
class Checkpoint:
    """Processing state of a log: the load-time high-water mark in microseconds, and total and daily row counts."""

    settings: str
    load: int = 0
    latest: int | None = None
    n_rows: int = 0
    days: Mapping[str, int] = field(default_factory=dict)


@dataclass(frozen=True)
class IncrementalSummary:
    """A log summary stored in `table`. `summarize` aggregates new rows and `merge` combines them with stored ones.

    The table is partitioned by the `day` of the log's rows. Only partitions that receive new rows are rewritten,
    and `last_load` records the load that last wrote them. `settings` identifies the configuration the summary
    depends on; changing it triggers a full rebuild.
    """

    table: RewritableTable
    loaded_col: str
    day: Column
    summarize: Callable[[DataFrame], DataFrame]
    merge: Callable[[DataFrame], DataFrame]
    settings: str

    def refresh(
        self,
        log: DataFrame,
        until: str | datetime | None = None,
        load: int | None = None,
    ) -> None:
        """Ingest the rows loaded before `until` (default: all) under load number `load` (default: the next).

        The checkpoint reflects the rows actually read, regardless of `until`. It is committed with the data, so an
        interrupted run neither loses nor duplicates rows. Nothing is written if there are no new rows.
        """
        digest = hashlib.sha256(self.settings.encode()).hexdigest()
        saved_state = self.table.marks()
        can_resume = saved_state.get("settings") == digest
        checkpoint = Checkpoint(**saved_state) if can_resume else Checkpoint(digest)
        loaded_at = column(self.loaded_col)
        day = partition_name(self.day)
        if until is not None:
            if (
                checkpoint.latest is not None
                and parse_timestamp(until).timestamp() <= checkpoint.latest / 1e6
            ):
                return
            log = log.filter(loaded_at < F.lit(parse_timestamp(until)))
        is_new = (
            loaded_at.isNotNull()
            if checkpoint.latest is None
            else loaded_at > F.timestamp_micros(F.lit(checkpoint.latest))
        )
        daily_stats_df = (
            log.filter(is_new)
            .groupBy(day)
            .agg(F.count("*"), F.unix_micros(F.max(loaded_at)))
        )
        daily_stats, n_rows = run_concurrently(
            log.sparkSession, daily_stats_df.collect, log.count
        )
        new_counts = {name: n for name, n, _ in daily_stats}
        latest = max((ts for *_, ts in daily_stats), default=checkpoint.latest)

        late_days = {}
        if n_rows != checkpoint.n_rows + sum(new_counts.values()):
            old_counts = log.filter(~holds(is_new)).groupBy(day).count().collect()
            late_days = {
                name: n for name, n in old_counts if n > checkpoint.days.get(name, 0)
            }
        if can_resume and n_rows == checkpoint.n_rows and not new_counts:
            return
        day_counts = Counter({**checkpoint.days, **late_days}) + Counter(new_counts)
        checkpoint = Checkpoint(
            digest, load or checkpoint.load + 1, latest, n_rows, dict(day_counts)
        )

        partial_df = self.summarize(
            log.filter(is_new | day.isin(*late_days) if late_days else is_new)
        )
        if can_resume:
            partial_df = partial_df.unionByName(
                self.table.read_partitions(new_counts.keys() - late_days).select(
                    *partial_df.columns
                )
            )
        merged_df = self.merge(materialize(partial_df)).withColumn(
            "last_load", F.lit(checkpoint.load)
        )
        if can_resume:
            self.table.rewrite(
                merged_df,
                {*new_counts, *late_days} - {UNDATED_PARTITION},
                asdict(checkpoint),
            )
        else:
            self.table.replace(merged_df, asdict(checkpoint))


def daily_profile(
    table: Table, time_col: str, model_col: str, loaded_col: str, columns: Sequence[str]
) -> IncrementalSummary:
    """Build an incremental summary of column metrics per `day` and model, stored with their partial aggregates."""
    keys = ["day", model_col]
    return IncrementalSummary(
        RewritableTable.by_day(table, column("day")),
        loaded_col,
        to_utc_date(time_col),
        summarize=lambda df: summarize(by_day(df, time_col), keys, columns),
        merge=lambda summaries: with_metrics(merge_summaries(summaries, keys)),
        settings=repr([time_col, model_col, loaded_col, *columns]),
    )


@dataclass(frozen=True)
class IncrementalMonitor:
    """Produces the same tables as a full monitor refresh while reading only new rows.

    The log's tallies (partial aggregates) are stored by day in `<name>_tallies` and used to recompute the
    windows affected by new rows. Percentiles and class scores are maintained as well.

    Bin edges must stay stable as rows arrive, so a continuous column without bounds is pinned once, to its range
    in the baseline or else in the log at that time. The bounds are saved with the monitor's definition.
    """

    monitor: Monitor
    loaded_col: str

    def refresh(self, until: str | datetime | None = None) -> None:
        """Ingest the rows loaded before `until` (default: all) and update both metric tables."""
        log, baseline = self.monitor.inputs()
        spec, tallies, tallies_table = self._take_in(log, baseline, until)

        def compute_profile(days: set[str]) -> DataFrame:
            return metrics.profile_metrics(
                log,
                spec,
                baseline,
                tallies.read_from(tallies_table.read_partitions(days)),
            )

        def compute_drift(days: set[str]) -> DataFrame:
            return metrics.drift_metrics(
                log,
                spec,
                baseline,
                tallies.read_from(tallies_table.read_partitions(days)),
            )

        revision = Revision(spec, baseline, tallies_table.folders())
        run_concurrently(
            log.sparkSession,
            lambda: revision.apply(self.monitor.profile, compute_profile),
            lambda: revision.apply(self.monitor.drift, compute_drift, looks_back=True),
        )

    def take_in(self, until: str | datetime | None = None) -> None:
        """Aggregate the rows loaded before `until` as a backfill step. Metrics are computed on the next refresh."""
        self._take_in(*self.monitor.inputs(), until)

    def _take_in(
        self, log: DataFrame, baseline: DataFrame | None, until: str | datetime | None
    ) -> tuple[MonitorSpec, Tallies, RewritableTable]:
        spec = self._pinned(log, baseline)
        replace(self.monitor, spec=spec, log=log, baseline=baseline).define()
        tallies = metrics.compute_tallies(log, spec)
        tallies_table = RewritableTable.by_day_of(self.monitor.tallies, FINE_START)
        IncrementalSummary(
            tallies_table,
            self.loaded_col,
            to_utc_date(metrics.event_time(log, spec)),
            summarize=lambda df: metrics.compute_tallies(df, spec).stacked(),
            merge=lambda partial_df: tallies.read_from(partial_df)
            .merged(spec.bins)
            .stacked(),
            settings=repr(
                [
                    replace(spec, baseline_table=None).to_json(),
                    spec.monitored_kinds(log),
                    self.loaded_col,
                ]
            ),
        ).refresh(log, until)
        return spec, tallies, tallies_table

    def _pinned(self, log: DataFrame, baseline: DataFrame | None) -> MonitorSpec:
        """Return the spec with bounds for every continuous column. Columns with no range yet are refit next time."""
        spec = self.monitor.spec
        saved_monitor = Monitor.find(
            self.monitor.namespace, self.monitor.spec.monitor_name
        )
        spec.validate(log, baseline)
        known_bounds = {
            **(saved_monitor.spec.bounds if saved_monitor else {}),
            **spec.bounds,
        }
        bounds = {
            name: tuple(known_bounds.get(name, (0.0, 0.0)))
            for name in spec.continuous_cols(log)
        }
        for df in (baseline, log):
            if df is not None and (
                unpinned_cols := [
                    name for name, (low, high) in bounds.items() if low >= high
                ]
            ):
                bounds |= {
                    name: (bin_spec.low, bin_spec.high)
                    for name, bin_spec in fit_bin_specs(df, unpinned_cols).items()
                }
        return replace(spec, bounds=bounds)
