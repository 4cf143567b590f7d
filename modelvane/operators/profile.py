"""Column profiles.

A *summary* (rows, count, sum, min, max) is a partial aggregate that can be merged across slices, models,
windows or loads. *Metrics* (count, percent_null, avg, min, max) are derived from the final summary.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructType, VariantType

from modelvane.functions.statistics import sample_stddev
from modelvane.functions.values import (
    category,
    column,
    finite,
    is_numeric,
    null,
    percent,
)
from modelvane.operators.groups import aggregate_per_column, sums, value_counts

CONTINUOUS, CATEGORICAL, NESTED = KINDS = ("continuous", "categorical", "nested")

METRICS = ("count", "percent_null", "avg", "min", "max")


def infer_column_kinds(
    schema: StructType,
    exclude: Collection[str] = (),
    overrides: Mapping[str, str] | None = None,
) -> dict[str, str]:
    """Classify each column as continuous (numeric types), nested (complex types) or categorical (all others)."""
    overrides = overrides or {}
    if unknown := sorted({*exclude, *overrides} - set(schema.names)):
        raise ValueError(f"unknown columns: {unknown}")
    for name, kind in overrides.items():
        if kind not in KINDS or (kind == CONTINUOUS and not is_numeric(schema[name])):
            raise ValueError(f"column {name!r} cannot be {kind}")
    kinds = {}
    for field in schema:
        if isinstance(field.dataType, ArrayType | MapType | StructType | VariantType):
            kinds[field.name] = NESTED
        else:
            kinds[field.name] = CONTINUOUS if is_numeric(field) else CATEGORICAL
    return {
        name: overrides.get(name, kind)
        for name, kind in kinds.items()
        if name not in exclude
    }


def summarize(df: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Summarize each column's non-missing values per group. Sum, min and max are null for non-numeric columns."""
    numeric_cols = {name for name in columns if is_numeric(df.schema[name])}
    row_count, null_value = F.count("*"), null()

    def build_aggregates(name: str, value: Column) -> dict[str, Column]:
        statistics = {"sum": F.sum(value), "min": F.min(value), "max": F.max(value)}
        counts = {"rows": row_count, "count": F.count(value)}
        return counts | (
            statistics
            if name in numeric_cols
            else dict.fromkeys(statistics, null_value)
        )

    values = {
        name: finite(name) if name in numeric_cols else column(name) for name in columns
    }
    return aggregate_per_column(df, keys, values, build_aggregates)


def merge_summaries(summaries: DataFrame, keys: Sequence[str]) -> DataFrame:
    return summaries.groupBy(*keys, "column_name").agg(
        *sums("rows", "count", "sum"),
        F.min("min").alias("min"),
        F.max("max").alias("max"),
    )


def with_metrics(summaries: DataFrame) -> DataFrame:
    """Add `avg` and `percent_null`, the percentage of missing values (0 to 100)."""
    null_count = column("rows") - column("count")
    return summaries.withColumns(
        {
            "percent_null": percent(null_count, "rows"),
            "avg": F.try_divide("sum", "count"),
        }
    )


def profile(df: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Compute the metrics of each column per group. Also supports streaming DataFrames."""
    return with_metrics(summarize(df, keys, columns)).select(
        *keys, "column_name", *METRICS
    )


def profile_by_kind(
    df: DataFrame, keys: Sequence[str], kinds: Mapping[str, str]
) -> DataFrame:
    """Profile columns of any type, using the metrics that apply to each column's kind.

    Continuous columns get moments and range, categorical columns an exact `distinct_count` (plus `max_length`
    for strings), and nested columns only counts. Each column is read by only one branch of the union.
    """
    categorical_cols = {
        name: category(df.schema[name])
        for name, kind in kinds.items()
        if kind == CATEGORICAL
    }
    string_cols = [
        name
        for name in categorical_cols
        if isinstance(df.schema[name].dataType, StringType)
    ]
    is_string = F.col("column_name").isin(string_cols)
    profiles = (
        value_counts(df, keys, categorical_cols)
        .groupBy(*keys, "column_name")
        .agg(
            F.sum("n").alias("rows"),
            F.sum(F.when(F.isnotnull("value"), F.col("n")).otherwise(0)).alias("count"),
            F.count("value").alias("distinct_count"),
            F.max(F.when(is_string, F.length("value"))).alias("max_length"),
        )
        .withColumns(
            {
                "kind": F.lit(CATEGORICAL),
                **dict.fromkeys(("avg", "min", "max", "stddev"), null()),
            }
        )
    )

    def build_aggregates(name: str, value: Column) -> dict[str, Column]:
        statistics = {
            "avg": F.avg(value),
            "min": F.min(value),
            "max": F.max(value),
            "stddev": sample_stddev(value),
        }
        counts = {
            "kind": F.lit(kinds[name]),
            "rows": F.count("*"),
            "count": F.count(value),
        }
        return counts | (
            statistics
            if kinds[name] == CONTINUOUS
            else dict.fromkeys(statistics, null())
        )

    other_cols = {
        name: finite(name) for name, kind in kinds.items() if kind == CONTINUOUS
    }
    other_cols |= {name: column(name) for name, kind in kinds.items() if kind == NESTED}
    if other_cols:
        profiles = profiles.unionByName(
            aggregate_per_column(df, keys, other_cols, build_aggregates),
            allowMissingColumns=True,
        )
    percent_null = percent(F.col("rows") - F.col("count"), "rows").alias("percent_null")
    metric_cols = ("distinct_count", "avg", "min", "max", "stddev", "max_length")
    return profiles.select(
        *keys, "column_name", "kind", "count", percent_null, *metric_cols
    )
