"""Means, variances and correlations using Spark's single-pass aggregates, which are numerically stable."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelvane.functions.statistics import variance
from modelvane.functions.values import column, finite, literal_at, named_struct
from modelvane.operators.groups import aggregate_per_column
from modelvane.operators.joins import join_on
from modelvane.session import materialize


def column_moments(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute `n`, `mean` and population `variance` of the finite values, for each group and column that has any."""

    def build_aggregates(_: str, value: Column) -> dict[str, Column]:
        return {"n": F.count(value), "mean": F.avg(value), "variance": variance(value)}

    return aggregate_per_column(
        df, keys, {name: finite(name) for name in columns}, build_aggregates
    ).filter("n > 0")


def merge_moments(moments: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Roll up `column_moments` results to coarser groups, summing within-group and between-group variance."""
    moments = materialize(moments)
    pooled_means = moments.groupBy(*keys).agg(
        F.expr("sum(n * mean) / sum(n) AS pooled_mean")
    )
    total_variance = F.expr(
        "sum(n * (variance + pow(mean - pooled_mean, 2))) / sum(n) AS variance"
    )
    grouped = join_on(moments, pooled_means, keys).groupBy(*keys)
    return grouped.agg(
        F.sum("n").alias("n"), F.max("pooled_mean").alias("mean"), total_variance
    )


def compare_means(
    moments: DataFrame, baseline: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Add `baseline_n`, `baseline_mean` and Welch's `t_statistic` to `column_moments` results.

    The statistic is null if either sample has fewer than two values, or both samples are constant.
    """
    renamed = baseline.withColumnsRenamed(
        {name: f"baseline_{name}" for name in ("n", "mean", "variance")}
    )
    squared_std_error = F.expr(
        "try_divide(variance, n - 1) + try_divide(baseline_variance, baseline_n - 1)"
    )
    t_statistic = F.try_divide(
        column("mean") - column("baseline_mean"), F.sqrt(squared_std_error)
    )
    return (
        join_on(moments, renamed, join_keys, "left")
        .withColumn("t_statistic", t_statistic)
        .fillna({"baseline_n": 0})
    )


def correlations(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute the Pearson `correlation` of each column pair per group, over the `n` rows where both are finite.

    The correlation is null if either column is constant on those rows.
    """
    finite_cols = {name: finite(name) for name in columns}
    names_a, names_b = zip(*combinations(columns, 2))
    points = F.array(*(named_struct(x=a, y=b) for a, b in zip(names_a, names_b)))
    x = F.expr("if(_point.y IS NULL, NULL, _point.x)")
    y = F.expr("if(_point.x IS NULL, NULL, _point.y)")
    correlation = F.try_divide(
        F.covar_pop(x, y), F.sqrt(variance(x)) * F.sqrt(variance(y))
    )
    return (
        df.withColumns(finite_cols)
        .select(*keys, F.posexplode(points).alias("_pair", "_point"))
        .groupBy(*keys, "_pair")
        .agg(F.count(x).alias("n"), correlation.alias("correlation"))
        .withColumns(
            {
                "column_a": literal_at(names_a, "_pair"),
                "column_b": literal_at(names_b, "_pair"),
            }
        )
        .select(*keys, "column_a", "column_b", "n", "correlation")
    )
