"""Histogram bucketing: equal-width bins for continuous columns and exact values for all other columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from modelvane.functions.values import (
    category,
    column,
    finite,
    finite_test,
    named,
    number_literal,
    literal_at,
    quoted,
)
from modelvane.operators.groups import value_counts
from modelvane.operators.joins import join_on

BINS = 20


@dataclass(frozen=True)
class BinSpec:
    """Equal-width bins from `low` to `high`. Outliers are clamped to the end bins; equal bounds give one bin."""

    low: float
    high: float
    bins: int = BINS

    def bin(self, col_name: str) -> Column:
        """Return the zero-based bin index of a column's value, or null if the value is missing."""
        index = "0"
        if self.high > self.low:
            normalized = f"(double({quoted(col_name)}) - {number_literal(self.low)}) / {number_literal(self.high - self.low)}"
            index = f"int(greatest(0, least(floor({normalized} * {self.bins}), {self.bins - 1})))"
        return F.expr(f"if({finite_test(col_name)}, {index}, NULL)")

    def label(self, col_name: str) -> Column:
        """Return the bin index as a string. A lookup is cheaper than formatting it for every row."""
        return literal_at(
            [str(index) for index in range(self.bins)], self.bin(col_name)
        )

    def edge(self, index: Column) -> Column:
        """Return the lower edge of bin `index`."""
        return index * float(self.high - self.low) / self.bins + self.low


def fit_bin_specs(
    df: DataFrame, columns: Sequence[str], n_bins: int = BINS
) -> dict[str, BinSpec]:
    """Fit a `BinSpec` to each column's minimum and maximum finite values."""
    if not columns:
        return {}
    bounds = df.agg(
        *(F.array(F.min(value), F.max(value)) for value in map(finite, columns))
    ).first()
    return {
        name: BinSpec(low or 0.0, high or 0.0, n_bins)
        for name, (low, high) in zip(columns, bounds)
    }


def min_max_from_summaries(summaries: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Extract min and max values from profile summaries as rows, so bin specs can be fitted without another scan."""
    bounds = summaries.select(
        "column_name", F.explode(F.array("min", "max")).alias("value")
    )
    return bounds.select(
        *named(
            {
                name: F.when(column("column_name") == name, column("value"))
                for name in columns
            }
        )
    )


def buckets(
    schema: StructType, columns: Sequence[str], bin_specs: Mapping[str, BinSpec]
) -> dict[str, Column]:
    """Return each column's bucket as a string: its bin if it has a bin spec, otherwise its value. Null if missing."""
    return {
        name: (
            bin_specs[name].label(name) if name in bin_specs else category(schema[name])
        )
        for name in columns
    }


def bucket_counts(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    bin_specs: Mapping[str, BinSpec] | None = None,
) -> DataFrame:
    """Count rows (`n`) per group, `column_name` and bucket (`value`). Missing values go in the null bucket."""
    counts = value_counts(df, keys, buckets(df.schema, columns, bin_specs or {}))
    return counts.withColumn("value", F.col("value").cast("string"))


def with_shares(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop the null bucket and add each remaining bucket's `share` of its group total.

    Totals use a join rather than a window because the number of categories per group is unbounded.
    """
    non_null_counts = counts.filter(F.isnotnull("value"))
    totals = non_null_counts.groupBy(*keys).agg(F.sum("n").alias("_total"))
    return (
        join_on(non_null_counts, totals, keys)
        .withColumn("share", F.col("n") / F.col("_total"))
        .drop("_total")
    )


def histograms(
    df: DataFrame, keys: Sequence[str], bin_specs: Mapping[str, BinSpec]
) -> DataFrame:
    """Return the non-empty bins of each column in `bin_specs` per group, with their edges, counts and shares."""
    shares = with_shares(
        bucket_counts(df, keys, list(bin_specs), bin_specs), [*keys, "column_name"]
    )
    index = F.col("value").cast("int")

    def lower_edge(bin_index: Column) -> Column:
        return F.coalesce(
            *(
                F.when(column("column_name") == name, spec.edge(bin_index))
                for name, spec in bin_specs.items()
            )
        )

    edges = lower_edge(index).alias("bin_low"), lower_edge(index + 1).alias("bin_high")
    return shares.select(*keys, "column_name", index.alias("bin"), *edges, "n", "share")
