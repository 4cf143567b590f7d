"""Column profiling: counts, ranges, percentiles, histograms and frequent values."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelvane.functions.windows import (
    DAY,
    GRANULARITIES,
    MONTH,
    WEEK,
    utc_midnight,
    to_utc_date,
    time_window_per_row,
)
from modelvane.monitor.history import pivot_metrics
from modelvane.monitor.metrics import TABLE_ROW, profile_metrics
from modelvane.operators import sketches
from modelvane.operators.groups import (
    SLICE_KEYS,
    SPLIT_KEYS,
    Slices,
    by_day,
    with_pooled,
)
from modelvane.operators.histograms import (
    BINS,
    bucket_counts,
    fit_bin_specs,
    histograms,
    with_shares,
)
from modelvane.operators.outliers import sigma_clip
from modelvane.operators.profile import (
    CATEGORICAL,
    infer_column_kinds,
    profile,
    profile_by_kind,
)
from modelvane.operators.quantiles import PERCENTILES, percentiles
from modelvane.operators.series import flag_spikes
from modelvane.plans.catch_model import (
    CONTINUOUS_COLS,
    DAILY_MONITOR,
    LABEL,
    LOG,
    MEASUREMENT_COLS,
    MODEL,
    MONITORED_COLS,
    NEGATIVE_ANGLE,
    NO_HANG_TIME,
    PLAY,
    PREDICTION,
    SLICE_COLS,
    read_daily_log,
)
from modelvane.sources.catalog import Namespace
from modelvane.sources.tables import read_table

CONDITION_SLICES = {
    "negative_angle": NEGATIVE_ANGLE,
    "no_hang_time": NO_HANG_TIME,
    "outfield": "fielder_position IN ('LF', 'CF', 'RF')",
}

# `sensor_id` is a numeric identifier, not a measurement, so profile it as categorical.
TRAJECTORY_KINDS = {"sensor_id": CATEGORICAL}


def profile_granularities(
    spark: SparkSession, data_dir: str, *, granularities: Sequence[str] = GRANULARITIES
) -> DataFrame:
    """Compute volume, accuracy and input data quality per model version by hour, day, week and month in one scan."""
    spec = replace(
        DAILY_MONITOR,
        granularities=granularities,
        slices=(),
        columns=("launch_speed", "hang_time"),
    )
    metrics = {
        "n": (TABLE_ROW, "count"),
        "accuracy_score": (TABLE_ROW, "accuracy_score"),
        "avg_launch_speed": ("launch_speed", "avg"),
        "hang_time_percent_null": ("hang_time", "percent_null"),
    }
    return pivot_metrics(
        profile_metrics(read_table(spark, data_dir, LOG), spec), MODEL, metrics
    ).drop(*SLICE_KEYS)


def profile_expression_slices(
    spark: SparkSession, data_dir: str, *, slices: Mapping[str, str] = CONDITION_SLICES
) -> DataFrame:
    """Compute daily volume, predicted catch rate and accuracy per model version, sliced by named SQL conditions."""
    spec = replace(DAILY_MONITOR, slices=slices, columns=(PREDICTION,))
    metrics = {
        "n": (TABLE_ROW, "count"),
        "pred_catch_rate": (PREDICTION, "avg"),
        "accuracy_score": (TABLE_ROW, "accuracy_score"),
    }
    pivoted_df = pivot_metrics(
        profile_metrics(read_table(spark, data_dir, LOG), spec), MODEL, metrics
    )
    return pivoted_df.select(
        to_utc_date("window_start").alias("day"), MODEL, *SLICE_KEYS, *metrics
    )


def profile_mixed_types(
    spark: SparkSession,
    data_dir: str,
    *,
    exclude: Sequence[str] = ("record_id",),
    kinds: Mapping[str, str] = TRAJECTORY_KINDS,
) -> DataFrame:
    """Profile the trajectory log per day and model, choosing each column's metrics by its type."""
    log_df = read_table(spark, data_dir, "trajectory_log")
    kinds = infer_column_kinds(
        log_df.schema, [*exclude, "scored_at", "model_id"], kinds
    )
    return profile_by_kind(by_day(log_df, "scored_at"), ["day", "model_id"], kinds)


def daily_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily percentiles of every continuous column, per model version and across all versions."""
    return percentiles(
        read_daily_log(spark, data_dir),
        ["day", MODEL],
        CONTINUOUS_COLS,
        PERCENTILES,
        pool=MODEL,
    )


def approx_profile_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of every continuous column per day, model version and slice, within 0.5% rank error."""
    slices = Slices.of(*SLICE_COLS)
    keys = ["day", MODEL]
    sketches_df = sketches.quantile_sketches(
        slices.split(read_daily_log(spark, data_dir)),
        [*keys, *SPLIT_KEYS],
        CONTINUOUS_COLS,
    )
    expanded_df = with_pooled(slices.widen(sketches_df), MODEL)
    quantiles_df = sketches.estimate_quantiles(
        expanded_df, [*keys, "is_pooled", *SLICE_KEYS], list(PERCENTILES.values())
    )
    percentile_cols = (
        F.col("quantiles")[index].alias(name) for index, name in enumerate(PERCENTILES)
    )
    return quantiles_df.select(*keys, *SLICE_KEYS, "column_name", "n", *percentile_cols)


def numeric_histograms(
    spark: SparkSession, data_dir: str, *, bins: int = BINS
) -> DataFrame:
    """Compute daily histograms of every continuous column per model version, with bin edges shared across the log."""
    log_df = read_daily_log(spark, data_dir)
    return histograms(
        log_df, ["day", MODEL], fit_bin_specs(log_df, CONTINUOUS_COLS, bins)
    )


def category_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily counts and shares of every position, stadium, prediction and label per model version."""
    counts_df = bucket_counts(
        read_daily_log(spark, data_dir),
        ["day", MODEL],
        [*SLICE_COLS, PREDICTION, LABEL],
    )
    return with_shares(counts_df, ["day", MODEL, "column_name"])


def approx_distinct_rollup(
    spark: SparkSession,
    data_dir: str,
    *,
    catalog: str | None = None,
    schema: str | None = None,
) -> DataFrame:
    """Estimate distinct plays, sensors and stadiums per day, week and month from saved daily sketches."""
    sketches_df = sketches.distinct_sketches(
        read_daily_log(spark, data_dir), ["day"], [PLAY, "sensor_id", "stadium"]
    )
    saved_df = (
        Namespace.open(spark, catalog, schema)
        .table(f"{LOG}_distinct_sketches")
        .replace(sketches_df)
    )
    granularities = [DAY, WEEK, MONTH]
    window_start = to_utc_date(
        time_window_per_row(utc_midnight("day"), "granularity", granularities)["start"]
    )
    expanded_df = saved_df.withColumn(
        "granularity", F.explode(F.lit(granularities))
    ).withColumn("window_start", window_start)
    return sketches.estimate_distinct(expanded_df, ["granularity", "window_start"])


def frequent_values(
    spark: SparkSession, data_dir: str, *, share: float = 0.02
) -> DataFrame:
    """Find the plays, sensors, stadiums and positions that account for more than `share` of a day's rows."""
    return sketches.heavy_hitters(
        read_daily_log(spark, data_dir),
        ["day"],
        [PLAY, "sensor_id", *SLICE_COLS],
        share,
    )


def missing_value_spikes(
    spark: SparkSession, data_dir: str, *, margin: float = 5.0
) -> DataFrame:
    """Flag days on which a column's null percentage is `margin` points above its median over the preceding week."""
    daily_df = profile(read_daily_log(spark, data_dir), ["day"], MONITORED_COLS).select(
        "day", "column_name", "percent_null"
    )
    return flag_spikes(
        daily_df, ["column_name"], "percent_null", "usual_percent", margin
    )


def robust_value_ranges(
    spark: SparkSession, data_dir: str, *, sigmas: float = 3.0
) -> DataFrame:
    """Suggest a valid range for each measurement and stadium by sigma clipping until no outliers remain."""
    ranges_df = sigma_clip(
        read_table(spark, data_dir, LOG), ["stadium"], MEASUREMENT_COLS, sigmas
    )
    return ranges_df.withColumnRenamed("passes", "rounds")
