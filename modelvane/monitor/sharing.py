"""Aggregate a log once for one monitor and reuse the result for monitors whose groups can be rolled up from it."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelvane.functions.windows import common_granularity, window_start
from modelvane.monitor import metrics
from modelvane.monitor.spec import MonitorSpec
from modelvane.monitor.tallies import FINE_START, Tallies
from modelvane.session import materialize, run_concurrently


def covers(spec: MonitorSpec, other: MonitorSpec) -> bool:
    """Return whether `other` can be rolled up from `spec`: same metrics, no extra slices and compatible windows.

    A log scan is shared only in that case, so that no task aggregates more groups than it would for `spec` alone.
    """
    ignored_fields = dict.fromkeys(
        ("name", "granularities", "slices", "baseline_table")
    )
    return (
        replace(spec, **ignored_fields) == replace(other, **ignored_fields)
        and other.slice_expressions.items() <= spec.slice_expressions.items()
        and common_granularity([*spec.granularities, *other.granularities])
        == common_granularity(spec.granularities)
    )


@dataclass(frozen=True)
class SharedTallies:
    """A log's reusable `tallies`, computed for a `spec` whose bins are all pinned."""

    log: DataFrame
    spec: MonitorSpec
    tallies: Tallies

    @classmethod
    def count(
        cls, log: DataFrame, spec: MonitorSpec, profile_tallies: Tallies
    ) -> SharedTallies:
        """Materialize the category and bin counts once and combine them with the existing `profile_tallies`."""
        drift_tallies = metrics.compute_tallies(log, spec)
        categories_df, bins_df = run_concurrently(
            log.sparkSession,
            lambda: materialize(drift_tallies.categories),
            lambda: (
                None if drift_tallies.bins is None else materialize(drift_tallies.bins)
            ),
        )
        return cls(
            log, spec, replace(profile_tallies, categories=categories_df, bins=bins_df)
        )

    def narrowed_to(self, spec: MonitorSpec) -> Tallies:
        """Derive the tallies for a covered spec with pinned bins. Only columns with different bounds are rescanned."""
        tallies = self.tallies.transformed(lambda _, df: self._rekeyed(df, spec))
        changed_bounds = {
            name: bounds
            for name, bounds in spec.bounds.items()
            if bounds != self.spec.bounds[name]
        }
        if not changed_bounds:
            return tallies
        rebinned_df = metrics.compute_tallies(
            self.log, replace(spec, columns=list(changed_bounds), bounds=changed_bounds)
        ).bins
        return replace(
            tallies,
            bins=tallies.bins.filter(
                ~F.col("column_name").isin(*changed_bounds)
            ).unionByName(rebinned_df),
        )

    def _rekeyed(self, df: DataFrame, spec: MonitorSpec) -> DataFrame:
        """Filter to the slices of `spec` and remap the window and slice keys to match it.

        Each slice expression covers every row exactly once, so the first can be used for a spec with no slices.
        """
        slice_names = list(self.spec.slice_expressions)
        slice_indices = [
            slice_names.index(name) for name in spec.slice_expressions
        ] or [0]
        key_exprs = {
            FINE_START: window_start(
                FINE_START, common_granularity(spec.granularities)
            ),
            "_slice": F.array_position(F.lit(slice_indices), F.col("_slice")).cast(
                "int"
            )
            - 1,
        }
        return df.filter(F.col("_slice").isin(slice_indices)).withColumns(key_exprs)
