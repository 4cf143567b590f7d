"""Quantile mapping of each group's values onto a fixed target distribution. Both may be of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelvane.functions.values import all_of, column, finite, null
from modelvane.operators.joins import lookup_join
from modelvane.operators.ordered import asof_merge, running_total, with_previous_value
from modelvane.session import materialize


def map_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    target: DataFrame,
    output_col: str,
) -> DataFrame:
    """Add `output_col`, the `target` value at the percentile rank that the row's `value_col` has in its group.

    The percentile rank is the fraction of the group's values that are lower plus half the fraction that are equal.
    Target percentiles are linearly interpolated, so order and ties are preserved. The result is null for a missing
    value or key, and for all rows if the target has no finite values. Only distinct value counts are sorted.
    """
    target_counts = materialize(
        _value_counts(target.withColumn("_all", F.lit(0)), ["_all"], value_col)
    )
    (target_size,) = target_counts.agg(F.sum("n")).first()
    if not target_size:
        return df.withColumn(output_col, null())
    target_counts = running_total(target_counts, ["_all"], "_value", "n", "upto")
    target_counts = with_previous_value(
        target_counts, ["_all"], ["_value"], "_value", "below"
    )
    target_counts = target_counts.selectExpr(
        "_all", "upto - n AS place", "_value AS value", "below"
    )

    counts = materialize(
        _value_counts(
            df.filter(all_of(column(key).isNotNull() for key in keys)), keys, value_col
        )
    )
    totals = counts.groupBy(*keys).agg(F.sum("n").alias("total"))
    ranked = lookup_join(
        running_total(counts, keys, "_value", "n", "upto"), totals, keys
    )
    position = F.expr("(upto - n / 2) / total") * (target_size - 1)
    target_positions = ranked.withColumns(
        {"position": position, "place": F.ceil(position), "_all": F.lit(0)}
    )

    # If a position falls just before a value's first rank, interpolate between that value and the previous one.
    step = F.col("step")
    rank_gap = F.col("step.place") - F.col("position")
    interpolated = F.greatest(
        step.below, step.value - rank_gap * (step.value - step.below)
    )
    mapped = F.when(rank_gap > 0, interpolated).otherwise(step.value).alias(output_col)
    mapping = asof_merge(target_positions, target_counts, ["_all"], "place").select(
        *keys, "_value", mapped
    )
    return lookup_join(
        df.withColumn("_value", _present(value_col)), mapping, [*keys, "_value"]
    ).drop("_value")


def _present(value_col: str) -> Column:
    # Adding 0 normalizes -0.0 to 0.0.
    return finite(value_col) + 0.0


def _value_counts(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    values = df.select(*keys, _present(value_col).alias("_value")).filter(
        "_value IS NOT NULL"
    )
    return values.groupBy(*keys, "_value").agg(F.count("*").alias("n"))
