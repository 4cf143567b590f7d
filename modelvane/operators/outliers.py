"""Robust ranges by sigma clipping: iteratively remove values far from the mean until no outliers remain."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelvane.functions.values import column, finite, named_struct
from modelvane.operators.groups import (
    MAX_TASK_ROWS,
    apply_per_group,
    sums,
    value_counts,
)
from modelvane.operators.joins import Lookup
from modelvane.session import materialize

# Added to the clipping threshold so that rounding error never clips a constant group.
_CLIP_TOLERANCE = 1e-9

# Values within this fraction of the clipping threshold are aggregated into a single core cell.
_CORE_FRACTION = 0.75

_RESULT_SCHEMA = "n bigint, n_kept bigint, passes int, mean double, stddev double, low double, high double"


def sigma_clip(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    sigmas: float = 3.0,
    max_task_rows: int = MAX_TASK_ROWS,
) -> DataFrame:
    """Sigma-clip each column per group and return statistics of the retained values.

    `n` counts the finite values, `n_kept` the retained values and `passes` the iterations that removed any.

    Limited-precision measurements have few distinct values, so each group's value counts are clipped in
    a single task. If a column has more than `max_task_rows` distinct values in any group, each pass runs
    as an aggregation over the counts of its tail values instead. Either way the input is scanned once.
    """
    finite_cols = {name: finite(name) for name in columns}
    group_keys = [*keys, "column_name"]
    counts = materialize(value_counts(df, keys, finite_cols).where("value IS NOT NULL"))
    large_groups = (
        counts.groupBy(*group_keys).count().where(column("count") > max_task_rows)
    )
    high_cardinality_cols = large_groups.agg(F.collect_set("column_name")).first()[0]
    ranges = _clip_in_tasks(
        counts.where(~column("column_name").isin(high_cardinality_cols)),
        group_keys,
        sigmas,
    )
    if not high_cardinality_cols:
        return ranges
    return ranges.union(
        _clip_by_aggregation(
            counts.where(column("column_name").isin(high_cardinality_cols)),
            group_keys,
            sigmas,
        )
    )


def _clip_in_tasks(counts: DataFrame, keys: Sequence[str], sigmas: float) -> DataFrame:
    def clip_group(group: pd.DataFrame) -> list[tuple]:
        group = group.sort_values("value")
        values = group["value"].to_numpy()
        weights = group["n"].to_numpy()
        passes = 0
        while True:
            center = values[len(values) // 2]
            mean = center + np.average(values - center, weights=weights)
            stddev = np.sqrt(np.average((values - mean) ** 2, weights=weights))
            is_outlier = np.abs(values - mean) > sigmas * stddev + _CLIP_TOLERANCE
            if not is_outlier.any():
                return [
                    (
                        group["n"].sum(),
                        weights.sum(),
                        passes,
                        mean,
                        stddev,
                        values[0],
                        values[-1],
                    )
                ]
            values = values[~is_outlier]
            weights = weights[~is_outlier]
            passes = passes + 1

    return apply_per_group(counts, keys, clip_group, _RESULT_SCHEMA)


def _clip_by_aggregation(
    counts: DataFrame, keys: Sequence[str], sigmas: float
) -> DataFrame:
    """Sigma-clip value counts using distributed aggregations.

    The retained values are always those from `low` to `high`, so the state is one row per group. Each pass
    aggregates cells: one for the group's core and one per value outside it. The counts are rescanned only
    when a pass would clip part of a core cell.
    """
    value = column("value")
    value_cell = named_struct(
        n="n", mean=value, variance=F.lit(0.0), low=value, high=value
    )
    value_cells = counts.select(*keys, value_cell.alias("cell"))
    initial_stats = counts.groupBy(*keys).agg(
        *sums("n"), (F.sum(value * column("n")) / F.sum("n")).alias("mean")
    )
    grouped_cells = (
        Lookup(materialize(initial_stats), keys).join(value_cells).groupBy(*keys)
    )
    active_groups = materialize(
        grouped_cells.agg(_clip_state(F.lit(0)).alias("next")).select(*keys, "next.*")
    )

    cells, converged = None, []
    while True:
        state = Lookup(active_groups, keys)
        needs_split = (F.col("cell.low") < F.col("cell.high")) & ~_is_within_sigmas(
            sigmas
        )
        if cells is None or not state.join(cells, "inner").where(needs_split).isEmpty():
            inliers = state.join(value_cells, "inner").where(_is_within_sigmas(sigmas))
            is_core = _is_within_sigmas(_CORE_FRACTION * sigmas)
            merged = inliers.groupBy(*keys, F.when(~is_core, F.col("cell.low"))).agg(
                _merged_cell().alias("cell")
            )
            cells = materialize(merged.select(*keys, "cell"))
        dropped_any = F.sum("cell.n") < F.max("n_kept")
        clipped = (
            state.join(cells, "inner").where(_is_within_sigmas(sigmas)).groupBy(*keys)
        )
        next_state = _clip_state(F.max("passes") + dropped_any.cast("int")).alias(
            "next"
        )
        pass_result = materialize(clipped.agg(next_state, dropped_any.alias("is_open")))
        converged.append(pass_result.where("NOT is_open").select(*keys, "next.*"))
        active_groups = pass_result.where("is_open").select(*keys, "next.*")
        if active_groups.isEmpty():
            return reduce(DataFrame.union, converged)


def _is_within_sigmas(sigmas: float) -> Column:
    """Check that an entire cell is in the retained range and within `sigmas` standard deviations of the mean."""
    cell, mean, low, high = map(column, ("cell", "mean", "low", "high"))
    distance = F.greatest(F.abs(cell.low - mean), F.abs(cell.high - mean))
    return (
        (cell.low >= low)
        & (cell.high <= high)
        & ((distance <= sigmas * column("stddev") + _CLIP_TOLERANCE) | (low == high))
    )


def _merged_cell() -> Column:
    """Aggregate cells into one. Moments are centered on the group's previous mean for numerical stability."""
    cell, n = column("cell"), F.sum("cell.n")
    offset = cell.mean - column("mean")
    shift = F.sum(cell.n * offset) / n
    variance = F.greatest(
        F.sum(cell.n * (cell.variance + offset * offset)) / n - shift * shift,
        F.lit(0.0),
    )
    low, high = F.min(cell.low), F.max(cell.high)
    mean = F.when(low < high, F.max("mean") + shift).otherwise(low)
    return named_struct(
        n=n,
        mean=mean,
        variance=F.when(low < high, variance).otherwise(0.0),
        low=low,
        high=high,
    )


def _clip_state(passes: Column) -> Column:
    merged = _merged_cell()
    counts = {"n": F.max("n"), "n_kept": merged.n, "passes": passes}
    return named_struct(
        **counts,
        mean=merged.mean,
        stddev=F.sqrt(merged.variance),
        low=merged.low,
        high=merged.high,
    )
