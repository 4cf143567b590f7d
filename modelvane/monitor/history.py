"""Queries over a monitor's saved metric tables. None of them read the source log."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelvane.functions.values import column, named
from modelvane.functions.windows import DAY
from modelvane.monitor.metrics import BASELINE, CONSECUTIVE, INPUT, TABLE_ROW
from modelvane.operators.classification import CLASS_SCORES
from modelvane.operators.groups import SLICE_KEYS
from modelvane.operators.joins import join_on
from modelvane.operators.profile import METRICS

# Selects each window's aggregate over all models and slices.
OVERALL_FILTER = "is_pooled AND slice_key IS NULL"

_DELTA_METRICS = ("count", "percent_null", "avg", "accuracy_score")


def with_window_bounds(metrics: DataFrame) -> DataFrame:
    return metrics.selectExpr(
        "window.start AS window_start", "window.end AS window_end", "*"
    )


def filter_by_granularity(metrics: DataFrame, granularity: str = DAY) -> DataFrame:
    """Filter to one granularity and add `window_start` and `window_end`. Baseline profile rows never match."""
    return with_window_bounds(metrics.filter(column("granularity") == granularity))


def quality_history(
    profile: DataFrame, model_col: str, granularity: str = DAY
) -> DataFrame:
    """Return the unsliced accuracy and row count per window and model."""
    model_metrics = _unsliced_model_metrics(profile, model_col, granularity)
    return model_metrics.select(
        "window_start", "window_end", column(model_col), "accuracy_score", "count"
    )


def overview(profile: DataFrame) -> DataFrame:
    """Return the row count and accuracy per window, across all models and slices."""
    overall = with_window_bounds(
        profile.filter(
            f"column_name = '{TABLE_ROW}' AND log_type = '{INPUT}' AND {OVERALL_FILTER}"
        )
    )
    keys = "granularity", "window_start"
    return overall.select(*keys, "count", "accuracy_score").orderBy(*keys)


def percentile_history(
    profile: DataFrame, model_col: str, names: Sequence[str], shifts: Sequence[str]
) -> DataFrame:
    """Return the saved unsliced percentiles as the columns `names`, with window-over-window deltas for `shifts`."""
    join_keys = ["granularity", "window_start", model_col, "is_pooled", "column_name"]
    current = with_window_bounds(
        profile.filter(
            f"log_type = '{INPUT}' AND slice_key IS NULL AND quantiles IS NOT NULL"
        )
    )
    previous = current.withColumn("window_start", column("window_end"))
    joined = join_on(
        current,
        previous.select(*map(column, join_keys), F.col("quantiles").alias("before")),
        join_keys,
        "left",
    )
    percentiles = {name: F.col("quantiles")[i] for i, name in enumerate(names)}
    deltas = {
        f"{name}_shift": percentiles[name] - F.col("before")[names.index(name)]
        for name in shifts
    }
    history = joined.select(
        *map(column, join_keys), F.col("count").alias("n"), *named(percentiles | deltas)
    )
    return history.drop("is_pooled").orderBy("column_name", "window_start")


def class_score_history(
    profile: DataFrame, model_col: str, granularity: str = DAY
) -> DataFrame:
    """Return macro and weighted class scores per labeled window and model. The monitor must store class scores."""
    score_cols = [
        F.col(f"{name}.{avg}").alias(f"{avg}_{name}")
        for name in CLASS_SCORES
        for avg in ("macro", "weighted")
    ]
    model_metrics = _unsliced_model_metrics(profile, model_col, granularity).filter(
        "accuracy_score IS NOT NULL"
    )
    return model_metrics.select("window_start", column(model_col), *score_cols)


def profile_history(
    profile: DataFrame,
    model_col: str,
    columns: Sequence[str],
    granularity: str = DAY,
    overall_only: bool = False,
) -> DataFrame:
    """Return the count, null percentage, mean and range of the given columns."""
    filtered = _filter_metrics(
        profile.filter(column("log_type") == INPUT), columns, granularity, overall_only
    )
    return filtered.select(
        "window_start", column(model_col), *SLICE_KEYS, "column_name", *METRICS
    )


def drift_history(
    drift: DataFrame,
    model_col: str,
    columns: Sequence[str],
    granularity: str = DAY,
    overall_only: bool = False,
) -> DataFrame:
    """Return the Jensen-Shannon distance and chi-squared p-value of the given columns."""
    drift_cols = (
        "drift_type",
        "js_distance",
        F.col("chi_squared_test.pvalue").alias("chi_sq_pvalue"),
    )
    filtered = _filter_metrics(drift, columns, granularity, overall_only)
    return filtered.select(
        "window_start", column(model_col), *SLICE_KEYS, "column_name", *drift_cols
    )


def pivot_metrics(
    profile: DataFrame, model_col: str, output_cols: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Pivot to one row per window, model and slice. `output_cols` maps each output name to (column_name, metric)."""
    aggregates = [
        F.max(F.when(column("column_name") == source_col, column(metric))).alias(name)
        for name, (source_col, metric) in output_cols.items()
    ]
    model_metrics = with_window_bounds(profile).filter("NOT is_pooled")
    return model_metrics.groupBy(
        "granularity", "window_start", "window_end", column(model_col), *SLICE_KEYS
    ).agg(*aggregates)


def profile_changes(
    profile: DataFrame, model_col: str, granularity: str = DAY
) -> DataFrame:
    """Return each group's metric deltas against the previous window and against the matching baseline slice."""
    deltas = {
        name: f"{name} - compared.{name} AS {name}_delta" for name in _DELTA_METRICS
    }
    deltas["quantiles"] = (
        "zip_with(quantiles, compared.quantiles, (own, other) -> own - other) AS quantile_deltas"
    )
    slice_keys = [*SLICE_KEYS, "column_name"]
    group_keys = ["window_start", model_col, "is_pooled", *slice_keys]
    compared = F.struct(*deltas).alias("compared")
    current = filter_by_granularity(profile, granularity)
    previous = current.withColumn("window_start", column("window_end")).select(
        *map(column, group_keys), compared
    )
    baseline = profile.filter(column("log_type") == BASELINE).select(
        *slice_keys, compared
    )
    joined = join_on(current, previous, group_keys).withColumn(
        "drift_type", F.lit(CONSECUTIVE)
    )
    joined = joined.unionByName(
        join_on(current, baseline, slice_keys).withColumn("drift_type", F.lit(BASELINE))
    )
    return joined.select(
        "window_start",
        column(model_col),
        *slice_keys,
        "drift_type",
        *map(F.expr, deltas.values()),
    )


def _unsliced_model_metrics(
    profile: DataFrame, model_col: str, granularity: str
) -> DataFrame:
    model_metrics = profile.filter(
        f"column_name = '{TABLE_ROW}' AND slice_key IS NULL AND NOT is_pooled"
    )
    return filter_by_granularity(model_metrics, granularity).orderBy(
        "window_start", column(model_col)
    )


def _filter_metrics(
    metrics: DataFrame, columns: Sequence[str], granularity: str, overall_only: bool
) -> DataFrame:
    filtered = filter_by_granularity(metrics, granularity).filter(
        column("column_name").isin(list(columns))
    )
    return (filtered.filter(OVERALL_FILTER) if overall_only else filtered).orderBy(
        "column_name", "window_start"
    )
