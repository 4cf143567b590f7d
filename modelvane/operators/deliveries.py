"""Log delivery operators: deduplication, arrival delays, and detection of new and vanished values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelvane.functions.values import category, column
from modelvane.functions.windows import MICROS_PER_SECOND, micros_between, to_utc_date
from modelvane.operators.groups import value_counts
from modelvane.operators.joins import join_on
from modelvane.operators.quantiles import percentiles


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Deduplicate to the row with the greatest `order_cols` (nulls lowest) per key, adding `extra_aggs` per key.

    Unlike a ranking window, an aggregation reduces hot keys before the shuffle. The remaining
    columns break ties, so the result is deterministic.
    """
    other_cols = [name for name in df.columns if name not in (*keys, *order_cols)]
    latest_df = df.groupBy(*keys).agg(
        F.max(F.struct(*order_cols, *other_cols)).alias("_latest"), *extra_aggs
    )
    extra_cols = latest_df.columns[len(keys) + 1 :]
    return latest_df.select("*", "_latest.*").select(*df.columns, *extra_cols)


def delay_stats(
    df: DataFrame, keys: Sequence[str], event_time_col: str, arrival_time_col: str
) -> DataFrame:
    """Compute exact delay percentiles and counts of late (later UTC day) and early (negative delay) rows per group."""
    delays = df.withColumn(
        "delay", micros_between(event_time_col, arrival_time_col) / MICROS_PER_SECOND
    )
    counts = delays.groupBy(*keys).agg(
        F.count_if(to_utc_date(arrival_time_col) > to_utc_date(event_time_col)).alias(
            "late_rows"
        ),
        F.count_if(column("delay") < 0).alias("early_rows"),
        F.max("delay").alias("max_seconds"),
    )
    quantiles = {"p50_seconds": 0.5, "p99_seconds": 0.99}
    delay_percentiles = percentiles(
        delays, keys, ["delay"], quantiles, interpolate=False
    )
    return join_on(counts, delay_percentiles, keys).select(
        *keys, "n", "late_rows", "early_rows", *quantiles, "max_seconds"
    )


def value_churn(
    df: DataFrame, baseline: DataFrame, columns: Sequence[str], time_col: str
) -> DataFrame:
    """Find values only in `df` ('new') or only in the baseline ('vanished'), with first and last seen times."""
    combined_df = df.select(
        *columns, time_col, F.lit(True).alias("is_current")
    ).unionByName(baseline.select(*columns, time_col, F.lit(False).alias("is_current")))
    counts = value_counts(
        combined_df,
        [],
        {name: category(combined_df.schema[name]) for name in columns},
        F.count_if("is_current").alias("n_current"),
        F.min(time_col).alias("first_seen"),
        F.max(time_col).alias("last_seen"),
    )
    return counts.filter("value IS NOT NULL AND n_current IN (0, n)").selectExpr(
        "column_name",
        "value",
        "if(n_current > 0, 'new', 'vanished') AS status",
        "n",
        "first_seen",
        "last_seen",
    )
