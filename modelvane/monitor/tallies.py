"""Mergeable aggregates that a monitor stores for a log. Merging those of two logs gives those of their union."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelvane.operators.binned import sum_bin_counts
from modelvane.operators.groups import SPLIT_KEYS, sums
from modelvane.operators.profile import merge_summaries
from modelvane.operators.sketches import merge_quantile_sketches

# Finest aggregation grain for raw rows: the shortest time window, the model and one slice.
FINE_START = "_start"
FINE_KEYS = (FINE_START, "_model", *SPLIT_KEYS)


@dataclass(frozen=True)
class Tallies:
    """Partial aggregates grouped by FINE_KEYS. Aggregates that a monitor does not need are None.

    summaries: counts, sum and range per column.
    sketches: a bounded-size quantile sketch per continuous column.
    confusion: row counts per prediction and label.
    categories, bins: row counts per value of a categorical column and per bin of a continuous column.
    """

    summaries: DataFrame | None = None
    sketches: DataFrame | None = None
    confusion: DataFrame | None = None
    categories: DataFrame | None = None
    bins: DataFrame | None = None

    def stacked(self) -> DataFrame:
        """Union all aggregates so they can be saved in one write. The `tally` column holds the aggregate type."""
        tagged_dfs = (
            df.withColumn("tally", F.lit(name)) for name, df in self._present().items()
        )
        return reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged_dfs
        )

    def read_from(self, stacked_df: DataFrame) -> Tallies:
        """Split the output of `stacked` into the same aggregate types as this instance."""
        return self.transformed(
            lambda name, df: stacked_df.filter(F.col("tally") == name).select(
                df.columns
            )
        )

    def merged(self, n_bins: int) -> Tallies:
        """Merge the partial aggregates into one row per group."""
        merge_funcs = {
            "summaries": lambda df: merge_summaries(df, FINE_KEYS),
            "sketches": lambda df: merge_quantile_sketches(df, FINE_KEYS),
            "confusion": _sum_counts,
            "categories": _sum_counts,
            "bins": lambda df: sum_bin_counts(df, [*FINE_KEYS, "column_name"], n_bins),
        }
        return self.transformed(lambda name, df: merge_funcs[name](df))

    def transformed(self, func: Callable[[str, DataFrame], DataFrame]) -> Tallies:
        return Tallies(**{name: func(name, df) for name, df in self._present().items()})

    def _present(self) -> dict[str, DataFrame]:
        return {name: df for name, df in vars(self).items() if df is not None}


def _sum_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*counts.drop("n").columns).agg(*sums("n"))
