"""Running totals, previous values and as-of joins over groups of any size.

A window function sorts each group in a single task. To avoid that, rows are first range-partitioned into
*blocks* of similar size, so a large group spans many of them. Each block is prefixed with a carry-in
row that aggregates the preceding blocks, and the window is evaluated within the block.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from modelvane.operators.groups import max_group_size
from modelvane.operators.joins import partial_broadcast_join
from modelvane.session import materialize

BLOCK_COL = "_block"

# With up to this many right-side rows per key, `asof_join` collects them into an array and skips sorting the left side.
MAX_PACKED_STEPS = 64


def assign_range_blocks(
    df: DataFrame, order_cols: Sequence[str], num_blocks: int | None = None
) -> DataFrame:
    """Range-partition by `order_cols` and store the partition ID in `BLOCK_COL`.

    Rows with equal sort keys share a block, so pre-aggregate duplicates to avoid skew. Spark samples
    the range bounds, so the result is materialized to give every consumer the same ones.
    """
    partitioned = (
        df.repartitionByRange(num_blocks, *order_cols)
        if num_blocks
        else df.repartitionByRange(*order_cols)
    )
    return materialize(partitioned.withColumn(BLOCK_COL, F.spark_partition_id()))


def running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    weight_col: str,
    output_col: str,
    fit_in_tasks: bool = False,
) -> DataFrame:
    """Add `output_col`, the cumulative sum of `weight_col` per group, including the current row.

    Set `fit_in_tasks` to skip range partitioning when every group is known to fit in a single task.
    """

    def cumulative_sum(window: WindowSpec) -> Column:
        return F.sum(weight_col).over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )

    if fit_in_tasks:
        return df.withColumn(
            output_col, cumulative_sum(Window.partitionBy(*keys).orderBy(order_col))
        )
    blocks = assign_range_blocks(df, [*keys, order_col])
    carry_in = blocks.groupBy(*keys, BLOCK_COL).agg(
        F.sum(F.sum(weight_col)).over(_preceding_blocks_window(keys)).alias(weight_col)
    )
    return _apply_block_window(
        blocks, carry_in, keys, [order_col], output_col, cumulative_sum
    )


def with_previous_value(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    value_col: str,
    output_col: str,
    fit_in_tasks: bool = False,
) -> DataFrame:
    """Add `output_col`, the last non-null `value_col` among the group's preceding rows."""

    def previous_value(window: WindowSpec) -> Column:
        return F.last(value_col, ignorenulls=True).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    if fit_in_tasks:
        return df.withColumn(
            output_col, previous_value(Window.partitionBy(*keys).orderBy(*order_cols))
        )
    blocks = assign_range_blocks(df, [*keys, *order_cols])
    last_value = F.max_by(
        value_col, F.when(F.isnotnull(value_col), F.struct(*order_cols))
    )
    carry_in = blocks.groupBy(*keys, BLOCK_COL).agg(
        F.last(last_value, ignorenulls=True)
        .over(_preceding_blocks_window(keys))
        .alias(value_col)
    )
    return _apply_block_window(
        blocks, carry_in, keys, order_cols, output_col, previous_value
    )


def asof_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], order_col: str
) -> DataFrame:
    """Match each `left` row to the latest `right` row with the same keys at or before its `order_col`.

    The match is added as the struct `step`, or null if there is none. `order_col` must be non-null,
    and unique per key in `right`. If no key has more than `MAX_PACKED_STEPS` rows in `right`, matches
    are looked up in a per-key array. Otherwise this falls back to `asof_merge`.
    """
    if max_group_size(right, keys) > MAX_PACKED_STEPS:
        return asof_merge(left, right, keys, order_col)
    step_arrays = (
        _as_structs(right, keys, order_col)
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_list("step")).alias("step"))
    )
    candidates = F.filter("step", lambda step: step[order_col] <= F.col(order_col))
    return partial_broadcast_join(left, step_arrays, keys).withColumn(
        "step", F.try_element_at(candidates, F.lit(-1))
    )


def asof_merge(
    left: DataFrame, right: DataFrame, keys: Sequence[str], order_col: str
) -> DataFrame:
    """Run an `asof_join` of any size by unioning and sorting both sides, then forward-filling `step`."""
    # Right rows sort first on ties. Tied left rows sort by input partition, which spreads duplicates across blocks.
    combined = left.withColumn("_tie", F.spark_partition_id()).unionByName(
        _as_structs(right, keys, order_col).withColumn("_tie", F.lit(-1)),
        allowMissingColumns=True,
    )
    return (
        with_previous_value(combined, keys, [order_col, "_tie"], "step", "step")
        .filter("_tie >= 0")
        .drop("_tie")
    )


def _as_structs(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    step_schema = df.select(
        order_col, *df.drop(*keys, order_col).columns
    ).schema.toNullable()
    return df.select(
        *keys, order_col, F.struct(*step_schema.names).cast(step_schema).alias("step")
    )


def _preceding_blocks_window(keys: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(BLOCK_COL)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _apply_block_window(
    blocks: DataFrame,
    carry_in: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    output_col: str,
    window_fn: Callable[[WindowSpec], Column],
) -> DataFrame:
    """Evaluate `window_fn` per group and block, with the `carry_in` row ordered before the block's own rows."""
    combined = blocks.unionByName(
        carry_in.withColumn("_carried", F.lit(True)), allowMissingColumns=True
    )
    window = Window.partitionBy(*keys, BLOCK_COL).orderBy(
        F.desc_nulls_last("_carried"), *order_cols
    )
    partitioned = combined.repartitionById(
        max(1, blocks.rdd.getNumPartitions()), BLOCK_COL
    )
    return (
        partitioned.withColumn(output_col, window_fn(window))
        .filter("_carried IS NULL")
        .drop("_carried", BLOCK_COL)
    )
