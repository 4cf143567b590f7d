"""Single-pass aggregation over multiple columns, slices and models.

Raw rows are aggregated once, at the finest grain. Coarser groups (all slices, all models) are then
rolled up from that summary, which is far cheaper than grouping sets on raw rows.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from modelvane.functions.values import column, named, null, literal_at, quoted
from modelvane.functions.windows import to_utc_date

POOLED = ":all"

# Columns that identify the slice after `Slices.split` and `Slices.widen`, respectively.
SPLIT_KEYS = ("_slice", "_slice_value")
SLICE_KEYS = ("slice_key", "slice_value")

# Maximum number of summary rows per group to process in a single task.
MAX_TASK_ROWS = 1_000_000


@dataclass(frozen=True)
class Slices:
    """Named expressions that each slice rows by value, including null. They are applied independently, not crossed."""

    expressions: Mapping[str, Column] = field(default_factory=dict)

    @classmethod
    def of(cls, *names: str) -> Slices:
        return cls({name: column(name) for name in names})

    def split(self, df: DataFrame) -> DataFrame:
        """Explode each row into one row per slice expression, for aggregation by SPLIT_KEYS."""
        if not self.expressions:
            return df.withColumns({"_slice": F.lit(0), "_slice_value": null("string")})
        values = F.array(*(value.cast("string") for value in self.expressions.values()))
        return df.select("*", F.posexplode(values).alias(*SPLIT_KEYS))

    def widen(self, summary: DataFrame) -> DataFrame:
        """Add slice names and rows for the unsliced group to a summary, for merging by SLICE_KEYS.

        The first expression's slices cover every row exactly once, so they are duplicated to form the
        unsliced group. Its null `slice_key` distinguishes it from a slice whose value is null.
        """
        slice_key = literal_at(list(self.expressions), "_slice").cast("string")
        is_first = (F.col("_slice") == 0) & F.lit(bool(self.expressions))
        slice_keys = F.when(is_first, F.array(slice_key, null("string"))).otherwise(
            F.array(slice_key)
        )
        return (
            summary.withColumn("slice_key", F.explode(slice_keys))
            .withColumn(
                "slice_value", F.when(F.isnotnull("slice_key"), F.col("_slice_value"))
            )
            .drop(*SPLIT_KEYS)
        )

    def totals(
        self,
        df: DataFrame,
        keys: Sequence[str],
        aggs: Mapping[str, Column],
        pool: str | None = None,
    ) -> DataFrame:
        """Compute additive aggregates by `keys`, overall and per slice. If set, also roll up over the `pool` key."""
        summary = self.widen(
            self.split(df).groupBy(*keys, *SPLIT_KEYS).agg(*named(aggs))
        )
        if pool:
            summary = with_pooled(summary, pool)
        elif not self.expressions:
            return summary.select(*keys, *SLICE_KEYS, *aggs)
        group_keys = [*keys, *SLICE_KEYS, *(["is_pooled"] if pool else [])]
        return summary.groupBy(*group_keys).agg(*sums(*aggs)).drop("is_pooled")


def by_day(df: DataFrame, time_col: str) -> DataFrame:
    """Drop rows with a null timestamp and add the UTC date as `day`."""
    return df.where(column(time_col).isNotNull()).withColumn(
        "day", to_utc_date(time_col)
    )


def sums(*names: str) -> list[Column]:
    """Return a sum expression for each column, aliased to the column's name."""
    return [F.expr(f"sum({name}) AS {name}") for name in map(quoted, names)]


def with_pooled(summary: DataFrame, model_col: str) -> DataFrame:
    """Duplicate each row under the model ':all'. `is_pooled` distinguishes it from a real model with that name."""
    exploded_df = summary.withColumn("is_pooled", F.explode(F.lit([False, True])))
    return exploded_df.withColumn(
        model_col, F.when(F.col("is_pooled"), POOLED).otherwise(column(model_col))
    )


def aggregate_per_column(
    df: DataFrame,
    keys: Sequence[str],
    values: Mapping[str, Column],
    build_aggs: Callable[[str, Column], Mapping[str, Column]],
) -> DataFrame:
    """Return one row per group and `column_name` with the aggregates from `build_aggs(name, value)`.

    All columns are computed in one wide aggregation, which is then unpivoted.
    """
    aliases = {name: f"_value{index}" for index, name in enumerate(values)}
    projected_df = df.select(
        *keys, *(value.alias(aliases[name]) for name, value in values.items())
    )
    agg_structs = [
        F.struct(
            F.lit(name).alias("column_name"), *named(build_aggs(name, column(alias)))
        )
        for name, alias in aliases.items()
    ]
    return (
        projected_df.groupBy(*keys)
        .agg(F.array(*agg_structs).alias("_columns"))
        .select(*keys, F.inline("_columns"))
    )


def value_counts(
    df: DataFrame,
    keys: Sequence[str],
    values: Mapping[str, Column],
    *extra_aggs: Column,
) -> DataFrame:
    """Count rows (`n`) per group, `column_name` and `value`, including null. The values must share a type.

    `extra_aggs` are computed alongside the count. Columns are identified by index during the
    aggregation, because an index hashes faster than a name.
    """
    exploded_df = df.select(
        "*", F.posexplode(F.array(*values.values())).alias("_column", "_value")
    )
    counts = exploded_df.groupBy(*keys, "_column", "_value").agg(
        F.count("*").alias("n"), *extra_aggs
    )
    named_counts = counts.withColumn(
        "_column", literal_at(list(values), "_column").cast("string")
    )
    return named_counts.withColumnsRenamed(
        {"_column": "column_name", "_value": "value"}
    )


def has_min_distinct_rows(df: DataFrame, min_count: int) -> bool:
    """Check for at least `min_count` distinct rows. The first few rows usually suffice, which avoids a shuffle."""
    return (
        len(set(df.take(10 * min_count))) >= min_count
        or len(df.distinct().take(min_count)) >= min_count
    )


def max_group_size(df: DataFrame, keys: Sequence[str]) -> int:
    """Return the row count of the largest group. Check this before processing a group in a single task."""
    return (
        df.groupBy(*keys)
        .agg(F.count("*").alias("_size"))
        .agg(F.max("_size"))
        .first()[0]
        or 0
    )


def apply_per_group(
    summary: DataFrame,
    keys: Sequence[str],
    func: Callable[[pd.DataFrame], Sequence[tuple]],
    result_ddl: str,
) -> DataFrame:
    """Apply `func` to each group in a single task. It must return rows matching `result_ddl`, without the keys.

    Use only on summaries whose group sizes are bounded by construction or checked with `max_group_size`.
    """
    schema = StructType(
        [*summary.select(*keys).schema.toNullable(), *StructType.fromDDL(result_ddl)]
    )
    output_cols = schema.names

    def apply_with_keys(key, group):
        return pd.DataFrame([(*key, *row) for row in func(group)], columns=output_cols)

    return summary.groupBy(*keys).applyInPandas(apply_with_keys, schema)
