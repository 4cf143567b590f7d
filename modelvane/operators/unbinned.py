"""Exact Kolmogorov-Smirnov and Wasserstein distances between distributions of any size.

Limited-precision measurements have low cardinality, so a single task can compare all the distributions
of a key. Otherwise the values are range-partitioned into blocks of bounded size. Each task receives one
block and each distribution's count of values below that block, which is enough to evaluate every CDF
over the block's range. In both cases a value is shuffled a small, fixed number of times regardless of how
many distributions it is compared with, so a baseline is never replicated per day.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from modelvane.operators.groups import MAX_TASK_ROWS, apply_per_group, sums
from modelvane.operators.joins import join_on
from modelvane.operators.ordered import BLOCK_COL, assign_range_blocks
from modelvane.session import materialize

_DISTANCES_SCHEMA = "current bigint, compared bigint, n_current bigint, n_compared bigint, ks_statistic double, wasserstein double"


def cdf_distances(
    counts: DataFrame,
    keys: Sequence[str],
    pairs: Sequence[tuple[int, int]],
    max_task_rows: int = MAX_TASK_ROWS,
) -> DataFrame:
    """Compute `n_current`, `n_compared`, `ks_statistic` and `wasserstein` per key and (`current`, `compared`) pair.

    `counts` holds the count `n` of each finite `value` per key and distribution, with `member` as the
    distribution ID. It is scanned multiple times. A pair is omitted if either distribution is empty.
    """

    def compare_group(group_pdf: pd.DataFrame) -> list[tuple]:
        member_stats = pd.DataFrame(
            {"below": 0, "total": group_pdf.groupby("member")["n"].sum()}
        )
        return _compare_cdf_segment(group_pdf, member_stats, [], pairs)

    def compare_block(block_pdf: pd.DataFrame) -> list[tuple]:
        is_offset = block_pdf["total"].notna()
        member_stats = block_pdf[is_offset].set_index("member")
        return _compare_cdf_segment(
            block_pdf[~is_offset],
            member_stats,
            member_stats[["start", "end"]].iloc[0],
            pairs,
        )

    max_group_rows, total_rows = (
        counts.groupBy(*keys).count().agg(F.max("count"), F.sum("count")).first()
    )
    if not total_rows or max_group_rows <= max_task_rows:
        return apply_per_group(counts, keys, compare_group, _DISTANCES_SCHEMA)
    num_partitions = max(
        counts.sparkSession.sparkContext.defaultParallelism,
        math.ceil(total_rows / max_task_rows),
    )
    blocks = assign_range_blocks(counts, [*keys, "value"], num_partitions)
    with_offsets = blocks.unionByName(
        _block_offsets(blocks, keys), allowMissingColumns=True
    ).repartitionById(num_partitions, BLOCK_COL)
    return (
        apply_per_group(
            with_offsets, [*keys, BLOCK_COL], compare_block, _DISTANCES_SCHEMA
        )
        .groupBy(*keys, "current", "compared", "n_current", "n_compared")
        .agg(F.max("ks_statistic").alias("ks_statistic"), *sums("wasserstein"))
    )


def _compare_cdf_segment(
    counts: pd.DataFrame,
    member_stats: pd.DataFrame,
    bounds: Sequence[float],
    pairs: Sequence[tuple[int, int]],
) -> list[tuple]:
    """Return the maximum difference and the area between each pair of CDFs over one value range.

    `member_stats` holds each distribution's count `below` the range and its `total` count.
    """
    counts_by_member = dict(
        list(counts[["member", "value", "n"]].sort_values("value").groupby("member"))
    )
    sorted_values, cdfs = {}, {}
    for member, count_below, total in member_stats[["below", "total"]].itertuples():
        member_counts = counts_by_member.get(member, counts[:0])
        sorted_values[member] = member_counts["value"].to_numpy()
        cdfs[member] = np.cumsum(np.append(count_below, member_counts["n"])) / total
    results = []
    for pair in (pair for pair in pairs if set(pair) <= cdfs.keys()):
        points = np.unique(
            np.concatenate([bounds, *(sorted_values[member] for member in pair)])
        )
        cdf_a, cdf_b = (
            cdfs[member][np.searchsorted(sorted_values[member], points, "right")]
            for member in pair
        )
        # Exclude the upper bound: it belongs to the next block, whose counts are not available here.
        abs_diffs = np.abs(cdf_a - cdf_b)[:-1]
        totals = (int(member_stats.at[member, "total"]) for member in pair)
        results.append(
            (*pair, *totals, abs_diffs.max(initial=0), abs_diffs @ np.diff(points))
        )
    return results


def _block_offsets(blocks: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per block and member with the block bounds, the member's count `below` it and its `total`."""
    bound_aggs = F.min("value").alias("first"), F.max("value").alias("last")
    block_counts = materialize(
        blocks.groupBy(*keys, BLOCK_COL, "member").agg(*sums("n"), *bound_aggs)
    )
    next_start = F.lead(F.min("first")).over(
        Window.partitionBy(*keys).orderBy(BLOCK_COL)
    )
    block_ranges = block_counts.groupBy(*keys, BLOCK_COL).agg(
        F.min("first").alias("start"),
        F.coalesce(next_start, F.max("last")).alias("end"),
        F.map_from_entries(F.collect_list(F.struct("member", "n"))).alias("sizes"),
    )
    member_totals = block_counts.groupBy(*keys, "member").agg(F.sum("n").alias("total"))
    preceding_window = (
        Window.partitionBy(*keys, "member")
        .orderBy(BLOCK_COL)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    count_below = F.coalesce(
        F.sum(F.try_element_at("sizes", "member")).over(preceding_window), F.lit(0)
    )
    return (
        join_on(block_ranges, member_totals, keys)
        .withColumn("below", count_below)
        .drop("sizes")
    )
