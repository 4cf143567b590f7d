"""Human-readable reports on an inference log, each computed in a single aggregation.

`means` maps an output name to a source column and its decimal places. Means skip nulls but propagate NaN
and infinities. `checks` maps an output name to a SQL condition matching the invalid rows to count. In
daily reports, rows without a timestamp are grouped under a null day.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelvane.functions.values import column, named
from modelvane.functions.windows import DAY, window_start
from modelvane.operators.classification import is_correct

Means = Mapping[str, tuple[str, int]]


def model_summary(
    df: DataFrame,
    model_col: str,
    prediction_col: str,
    label_col: str,
    means: Means,
    *extra_aggs: Column,
) -> DataFrame:
    """Compute `rows`, `accuracy` and the means per model. Rows missing a label or prediction count as incorrect."""
    row_count = F.count("*")
    accuracy = F.round(F.count_if(is_correct(prediction_col, label_col)) / row_count, 3)
    return df.groupBy(column(model_col)).agg(
        row_count.alias("rows"),
        accuracy.alias("accuracy"),
        *_rounded_means(means),
        *extra_aggs,
    )


def table_health(df: DataFrame, time_col: str, checks: Mapping[str, str]) -> DataFrame:
    """Return exactly one row with each check's failure count, `min_ts` and `max_ts`, even for an empty log."""
    return df.agg(*health_aggregates(time_col, checks))


def daily_trend(
    df: DataFrame, time_col: str, model_col: str, means: Means
) -> DataFrame:
    """Compute the row count `n` and the means per `day` and model, in chronological order."""
    grouped = df.groupBy(window_start(time_col, DAY).alias("day"), column(model_col))
    return grouped.agg(F.count("*").alias("n"), *_rounded_means(means)).orderBy(
        "day", column(model_col)
    )


def daily_quality(df: DataFrame, time_col: str, checks: Mapping[str, str]) -> DataFrame:
    """Compute the row count `n` and each check's failure count per `day`, in chronological order."""
    grouped = df.groupBy(window_start(time_col, DAY).alias("day"))
    return grouped.agg(F.count("*").alias("n"), *named(fault_counts(checks))).orderBy(
        "day"
    )


def fault_counts(checks: Mapping[str, str]) -> dict[str, Column]:
    return {name: F.count_if(F.expr(condition)) for name, condition in checks.items()}


def health_aggregates(time_col: str, checks: Mapping[str, str]) -> list[Column]:
    timestamp = column(time_col)
    return named(
        {**fault_counts(checks), "min_ts": F.min(timestamp), "max_ts": F.max(timestamp)}
    )


def _rounded_means(means: Means) -> list[Column]:
    return [
        F.round(F.avg(column(source_col)), decimals).alias(name)
        for name, (source_col, decimals) in means.items()
    ]
