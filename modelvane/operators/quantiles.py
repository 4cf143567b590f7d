"""Exact percentiles for groups of any size, without sorting or shuffling the raw values.

Spark's built-in `percentile` holds all of a group's distinct values in one task's memory. Here the first
pass builds a histogram of narrow bins (*cells*) and finds the cell containing each target rank. For
limited-precision measurements that cell has a single distinct value, so one pass is enough. Otherwise a
second pass ranks the values in the target cells only.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from modelvane.functions.values import column, finite, named, literal_at
from modelvane.operators.groups import MAX_TASK_ROWS, with_pooled
from modelvane.operators.joins import lookup_join
from modelvane.operators.ordered import running_total
from modelvane.session import materialize

PERCENTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}

# Values in a cell agree to this many significant bits, about four decimal digits. That gives at most
# 4.6 million cells over the float range, and a few thousand in practice.
_CELL_BITS = 14


def percentiles(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    quantiles: Mapping[str, float],
    interpolate: bool = True,
    pool: str | None = None,
    max_task_rows: int = MAX_TASK_ROWS,
) -> DataFrame:
    """Return the finite value count `n` and one column per quantile, for each group and `column_name` with n > 0.

    Quantile q is at zero-based position q * (n - 1), linearly interpolated between adjacent values.
    Without `interpolate` it is the smallest value whose empirical CDF is at least q.
    `pool` names a key to roll up, adding results pooled across all of its values.
    """
    values = df.select(
        *keys, F.posexplode(F.array(*map(finite, columns))).alias("_column", "value")
    )
    values = values.filter("value IS NOT NULL").withColumn(
        "cell", _round_to_cell(column("value"))
    )
    group_keys = [*keys, "_column", *(["is_pooled"] if pool else [])]
    positions = {
        name: _percentile_position(quantile, interpolate)
        for name, quantile in quantiles.items()
    }
    ranks = [
        round_fn(position)
        for position in positions.values()
        for round_fn in (F.floor, F.ceil)
    ]

    targets = materialize(_find_target_cells(values, group_keys, ranks, pool))
    rank_values = targets.filter("low = high").selectExpr(
        *group_keys, "n", "rank", "low AS value"
    )
    if max_cell_size := targets.filter("low < high").agg(F.max("size")).first()[0]:
        refined = _rank_within_cells(
            values,
            targets.filter("low < high"),
            group_keys,
            pool,
            max_cell_size <= max_task_rows,
        )
        rank_values = rank_values.unionByName(refined)

    def value_at(rank: Column) -> Column:
        return F.max(F.when(column("rank") == rank, column("value")))

    def interpolate_at(position: Column) -> Column:
        lower = value_at(F.floor(position))
        upper = value_at(F.ceil(position))
        return lower + (upper - lower) * (position - F.floor(position))

    results = rank_values.groupBy(*group_keys, "n").agg(
        *named({name: interpolate_at(pos) for name, pos in positions.items()})
    )
    return results.select(
        *keys, literal_at(columns, "_column").alias("column_name"), "n", *quantiles
    )


def _percentile_position(quantile: float, interpolate: bool) -> Column:
    """Return the zero-based position of a quantile among a group's `n` sorted values."""
    if interpolate:
        return (column("n") - 1) * quantile
    # Use integer arithmetic, since 0.07 * 100 exceeds 7 in floating point.
    numerator, denominator = (
        Fraction(quantile).limit_denominator(10_000).as_integer_ratio()
    )
    return F.expr(f"greatest(n * {numerator} - 1, 0) DIV {denominator}")


def _round_to_cell(value: Column) -> Column:
    """Round a value to `_CELL_BITS` significant bits using Veltkamp splitting, which preserves order."""
    single_precision = (
        F.greatest(F.lit(-3e38), F.least(F.lit(3e38), value))
        .cast("float")
        .cast("double")
    )
    scaled = single_precision * (2.0 ** (53 - _CELL_BITS) + 1)
    return scaled - (scaled - single_precision)


def _find_target_cells(
    values: DataFrame, keys: Sequence[str], ranks: Sequence[Column], pool: str | None
) -> DataFrame:
    """Find the cell containing each target `rank` per group.

    Each row has the cell's `size`, `low` and `high`, plus `before`, the number of values in preceding cells.
    """
    cells = values.groupBy(*(name for name in keys if name != "is_pooled"), "cell").agg(
        F.count("*").alias("size"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    if pool:
        aggregates = (
            F.sum("size").alias("size"),
            F.min("low").alias("low"),
            F.max("high").alias("high"),
        )
        cells = (
            with_pooled(cells, pool)
            .repartition(*keys)
            .groupBy(*keys, "cell")
            .agg(*aggregates)
        )
    running_window = Window.partitionBy(*keys).orderBy("cell")
    group_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        cells.withColumns(
            {
                "before": F.sum("size").over(running_window) - column("size"),
                "n": F.sum("size").over(group_window),
            }
        )
        .withColumn("rank", F.explode(F.array(*ranks)))
        .filter("rank >= before AND rank < before + size")
    )


def _rank_within_cells(
    values: DataFrame,
    targets: DataFrame,
    keys: Sequence[str],
    pool: str | None,
    fit_in_tasks: bool,
) -> DataFrame:
    """Return the `value` at each target rank by ranking the values within its cell."""
    cell_keys = [*keys, "cell"]
    join_keys = [name for name in cell_keys if name not in (pool, "is_pooled")]
    candidates = lookup_join(
        values, targets.select(*join_keys).distinct(), join_keys, "left_semi"
    )
    counts = candidates.groupBy(*values.columns).agg(F.count("*").alias("size"))
    counts = with_pooled(counts, pool) if pool else counts
    target_ranks = targets.groupBy(*cell_keys, "n", "before").agg(
        F.collect_set("rank").alias("ranks")
    )
    return (
        lookup_join(
            running_total(counts, cell_keys, "value", "size", "upto", fit_in_tasks),
            target_ranks,
            cell_keys,
            "inner",
        )
        .withColumn("rank", F.explode("ranks"))
        .filter("rank >= before + upto - size AND rank < before + upto")
        .select(*keys, "n", "rank", "value")
    )
