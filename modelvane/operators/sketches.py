"""Approximate profiling with Spark's built-in sketches. Only bounded-size summaries are shuffled."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelvane.functions.values import category, column, finite
from modelvane.operators.groups import aggregate_per_column, sums

# KLL sketches of this size have a rank error below 0.3% (Karnin, Lang and Liberty 2016).
QUANTILE_SKETCH_SIZE = 1_024

# HyperLogLog with 2^14 registers takes 16 KB and has a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14


def quantile_sketches(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the exact count `n` and a mergeable KLL `sketch` of the finite values per group and column, if any."""

    def build_aggregates(_: str, value: Column) -> dict[str, Column]:
        return {
            "n": F.count(value),
            "sketch": F.kll_sketch_agg_double(value, QUANTILE_SKETCH_SIZE),
        }

    return aggregate_per_column(
        df, keys, {name: finite(name) for name in columns}, build_aggregates
    ).filter("n > 0")


def merge_quantile_sketches(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    merged = F.call_function(
        "kll_merge_agg_double", column("sketch"), F.lit(QUANTILE_SKETCH_SIZE)
    )
    return sketches.groupBy(*keys, "column_name").agg(
        *sums("n"), merged.alias("sketch")
    )


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], probabilities: Sequence[float]
) -> DataFrame:
    """Merge `quantile_sketches` into coarser groups and return the estimates in the `quantiles` array."""
    quantiles = F.kll_sketch_get_quantile_double(
        "sketch", F.lit([float(p) for p in probabilities])
    )
    return (
        merge_quantile_sketches(sketches, keys)
        .withColumn("quantiles", quantiles)
        .drop("sketch")
    )


def distinct_sketches(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the exact `count` and a mergeable HLL `sketch` of the non-null values per group and column."""

    def build_aggregates(_: str, value: Column) -> dict[str, Column]:
        return {
            "count": F.count(value),
            "sketch": F.hll_sketch_agg(value, DISTINCT_SKETCH_BITS),
        }

    # Hash first to support any data type and to count empty strings, which the sketch would otherwise skip.
    hashes = {
        name: F.when(column(name).isNotNull(), F.xxhash64(column(name)))
        for name in columns
    }
    return aggregate_per_column(df, keys, hashes, build_aggregates)


def estimate_distinct(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge `distinct_sketches` into coarser groups and return `distinct_estimate`, capped at `count`."""
    estimate = F.least(F.hll_sketch_estimate(F.hll_union_agg("sketch")), F.sum("count"))
    return sketches.groupBy(*keys, "column_name").agg(
        *sums("count"), estimate.alias("distinct_estimate")
    )


def heavy_hitters(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], support: float = 0.02
) -> DataFrame:
    """Return the frequent values per group and column, relative to the `n` non-missing values.

    Every value with a frequency above `support` is returned, and none below half of `support`. The sketch is
    sized to keep its error under a tenth of `support`, and the cutoff is three quarters of `support`.
    """
    cutoff = 0.75 * support
    top_k = F.lit(math.ceil(2 / support))
    max_items_tracked = F.lit(math.ceil(30 / support))

    def build_aggregates(_: str, value: Column) -> dict[str, Column]:
        return {
            "n": F.count(value),
            "top": F.call_function("approx_top_k", value, top_k, max_items_tracked),
        }

    return (
        aggregate_per_column(
            df,
            keys,
            {name: category(df.schema[name]) for name in columns},
            build_aggregates,
        )
        .select(
            *keys, "column_name", "n", F.inline("top").alias("value", "count_estimate")
        )
        .filter(
            F.isnotnull("value") & (column("count_estimate") >= cutoff * column("n"))
        )
        .select(*keys, "column_name", "value", "n", "count_estimate")
    )
