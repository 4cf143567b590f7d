"""Gap, consecutive-day, spike and change point detection for daily time series.

Input is first aggregated to one row per series and day. Each window and task therefore processes at most
one row per calendar day for a series, regardless of the number of underlying log rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from modelvane.functions.values import column, named, null
from modelvane.operators.groups import apply_per_group
from modelvane.session import materialize

# Differences in gain below this tolerance are treated as floating-point error.
_GAIN_TOLERANCE = 1e-9


def find_date_gaps(daily_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the missing date ranges of each series, between the minimum and maximum `day` across all series.

    `gap_kind` is 'leading' or 'trailing' for a gap at either end of the overall range, and 'inner' otherwise.
    """
    series = materialize(
        daily_df.groupBy(*keys).agg(F.sort_array(F.collect_set("day")).alias("seen"))
    )
    min_day = series.agg(F.min(F.array_min("seen"))).scalar()
    max_day = series.agg(F.max(F.array_max("seen"))).scalar()
    # Pair each observed day with the next one, padding both ends with null.
    prev_days = F.array_prepend("seen", null("date"))
    next_days = F.array_append("seen", null("date"))
    gap_cols = {
        "first_day": F.coalesce(F.date_add("before", 1), min_day),
        "last_day": F.coalesce(F.date_sub("after", 1), max_day),
        "gap_kind": F.when(F.isnull("before"), "leading")
        .when(F.isnull("after"), "trailing")
        .otherwise("inner"),
    }
    return (
        series.select(
            *keys, F.inline(F.arrays_zip(prev_days, next_days)).alias("before", "after")
        )
        .withColumns(gap_cols)
        .select(*keys, "first_day", "last_day", _days_spanned(), "gap_kind")
        .where("days > 0")
    )


def merge_consecutive_days(
    daily_df: DataFrame, keys: Sequence[str], aggregates: Mapping[str, Column]
) -> DataFrame:
    """Aggregate each run of consecutive days in a series into one row with `first_day`, `last_day` and `days`."""
    # Gaps and islands: the day minus its row number is constant within a run of consecutive days.
    island_key = F.date_sub(
        "day", F.row_number().over(Window.partitionBy(*keys).orderBy("day"))
    )
    return (
        daily_df.withColumn("_run", island_key)
        .groupBy(*keys, "_run")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            *named(aggregates),
        )
        .select(*keys, "first_day", "last_day", _days_spanned(), *aggregates)
    )


def flag_spikes(
    daily_df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    median_col: str,
    margin: float,
    lookback: int = 7,
) -> DataFrame:
    """Add the rolling median of the previous `lookback` days, and flag values more than `margin` above it."""
    lookback_window = (
        Window.partitionBy(*keys)
        .orderBy(F.unix_date("day"))
        .rangeBetween(-lookback, -1)
    )
    with_median = daily_df.withColumn(
        median_col, F.percentile(value_col, 0.5).over(lookback_window)
    )
    return with_median.withColumn(
        "is_spike", F.round(column(value_col) - column(median_col), 9) > margin
    )


def detect_change_points(
    daily_df: DataFrame, keys: Sequence[str], penalty: float = 15.0
) -> DataFrame:
    """Find the days on which the mean of a series shifts, using binary segmentation (Scott and Knott 1974).

    `daily_df` has one row per series and day with the `n`, `mean` and population `variance` of its values.
    A segment is split at the point that most reduces the squared error, if the gain exceeds `penalty` times
    the segment's variance. Both sides are then split recursively at the next `depth`.
    """

    def find_splits(segment: pd.DataFrame, depth: int) -> Iterator[tuple]:
        if len(segment) < 2:
            return
        n = segment["n"].to_numpy(float)
        segment_mean = np.average(segment["mean"], weights=n)
        deviations = segment["mean"].to_numpy() - segment_mean
        variance = np.average(segment["variance"] + deviations**2, weights=n)
        n_before = np.cumsum(n)[:-1]
        sum_before = np.cumsum(n * deviations)[:-1]
        n_after = n.sum() - n_before
        sum_after = n @ deviations - sum_before
        gains = (
            n_before
            * n_after
            / n.sum()
            * (sum_before / n_before - sum_after / n_after) ** 2
        )
        best_idx = np.argmax(gains >= gains.max() * (1 - _GAIN_TOLERANCE))
        if gains[best_idx] > _GAIN_TOLERANCE + penalty * variance:
            sides = segment.iloc[: best_idx + 1], segment.iloc[best_idx + 1 :]
            yield sides[1]["day"].iloc[0], depth, *(
                np.average(side["mean"], weights=side["n"]) for side in sides
            )
            for side in sides:
                yield from find_splits(side, depth + 1)

    return apply_per_group(
        daily_df.select(*keys, "day", "n", "mean", "variance"),
        keys,
        lambda series: list(find_splits(series.sort_values("day"), 1)),
        "change_day date, depth int, mean_before double, mean_after double",
    )


def _days_spanned() -> Column:
    return (F.date_diff("last_day", "first_day") + 1).alias("days")
