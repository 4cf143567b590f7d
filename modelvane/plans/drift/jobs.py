"""Drift between days, model versions and the baseline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from modelvane.functions.values import finite, is_finite, null, named_struct
from modelvane.functions.windows import WEEK, to_utc_date, window_start
from modelvane.monitor.metrics import BASELINE, CONSECUTIVE
from modelvane.operators import divergence, moments
from modelvane.operators.deliveries import latest_per_key, value_churn
from modelvane.operators.groups import (
    SLICE_KEYS,
    SPLIT_KEYS,
    Slices,
    max_group_size,
    value_counts,
)
from modelvane.operators.histograms import (
    bucket_counts,
    min_max_from_summaries,
    fit_bin_specs,
)
from modelvane.operators.joins import join_on
from modelvane.operators.ordered import MAX_PACKED_STEPS, asof_join, with_previous_value
from modelvane.operators.profile import profile, summarize, with_metrics
from modelvane.operators.quantiles import percentiles
from modelvane.operators.series import detect_change_points
from modelvane.operators.stability import stability_index
from modelvane.operators.unbinned import cdf_distances
from modelvane.operators.validation import bin_specs_from_rules
from modelvane.plans.catch_model import (
    BASELINE_LOG,
    CONTINUOUS_COLS,
    LOG,
    MEASUREMENT_COLS,
    MODEL,
    MONITORED_COLS,
    PREDICTION,
    SLICE_COLS,
    TIME,
    read_daily_log,
)
from modelvane.session import materialize
from modelvane.sources.tables import read_table

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def drift_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each continuous column's mean, quartile and null rate deltas against the previous day and baseline."""
    combined_df = _read_log_with_baseline(spark, data_dir)
    keys = ["day", "column_name"]
    quartiles = percentiles(combined_df, ["day"], CONTINUOUS_COLS, QUARTILES)
    stat_names = ("avg", *QUARTILES, "percent_null")
    stats = join_on(
        profile(combined_df, ["day"], CONTINUOUS_COLS), quartiles, keys, "left"
    )
    stats = materialize(
        stats.select(*keys, F.struct("count", *stat_names).alias("side"))
    )
    previous_day_ref = named_struct(
        drift_type=F.lit(CONSECUTIVE), compared_day=F.date_sub("day", 1)
    )
    baseline_ref = named_struct(drift_type=F.lit(BASELINE), compared_day=null("date"))
    comparisons = stats.filter("day IS NOT NULL").select(
        "*", F.inline(F.array(previous_day_ref, baseline_ref))
    )
    reference_stats = stats.withColumnsRenamed(
        {"day": "compared_day", "side": "compared"}
    )
    return join_on(
        comparisons, reference_stats, ["compared_day", "column_name"]
    ).selectExpr(
        "day",
        "drift_type",
        "column_name",
        "side.count AS n_current",
        "compared.count AS n_compared",
        *(f"side.{name} - compared.{name} AS {name}_delta" for name in stat_names),
    )


def unbinned_numeric_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily Kolmogorov-Smirnov and Wasserstein distances against the previous day and the baseline.

    Unlike binned metrics, these still detect drift when a single outlier would stretch the bin range.
    """
    # Encode dates as days since the epoch, and the baseline as a sentinel outside the valid date range.
    baseline_id = 2**31 - 1
    df = _read_log_with_baseline(spark, data_dir).withColumn(
        "member", F.coalesce(F.unix_date("day"), F.lit(baseline_id))
    )
    counts = value_counts(
        df, ["member"], {name: finite(name) for name in CONTINUOUS_COLS}
    )
    counts = materialize(counts.filter("value IS NOT NULL"))
    days = {row.member for row in counts.select("member").distinct().collect()} - {
        baseline_id
    }
    pairs = [(day, reference) for day in days for reference in (day - 1, baseline_id)]
    return cdf_distances(counts, ["column_name"], pairs).select(
        F.date_from_unix_date("current").alias("day"),
        F.when(F.col("compared") == baseline_id, BASELINE)
        .otherwise(CONSECUTIVE)
        .alias("drift_type"),
        F.expr("* EXCEPT (current, compared)"),
    )


def population_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily population stability index (PSI) per model and continuous column, using baseline deciles."""
    baseline = read_table(spark, data_dir, BASELINE_LOG)
    return stability_index(
        read_daily_log(spark, data_dir), baseline, ["day", MODEL], CONTINUOUS_COLS
    )


def model_version_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare inputs, scores and predictions across model versions to find shifts that per-version drift misses."""
    log = read_table(spark, data_dir, LOG)
    summaries = materialize(with_metrics(summarize(log, [MODEL], MONITORED_COLS)))
    bin_specs = fit_bin_specs(
        min_max_from_summaries(summaries, CONTINUOUS_COLS), CONTINUOUS_COLS
    )
    counts = materialize(bucket_counts(log, [MODEL], MONITORED_COLS, bin_specs))
    pairs = divergence.compare_members(
        counts, ["column_name"], MODEL, "model_a", "model_b"
    )
    for suffix in "ab":
        means = summaries.selectExpr(
            f"{MODEL} AS model_{suffix}", "column_name", f"avg AS avg_{suffix}"
        )
        pairs = join_on(pairs, means, [f"model_{suffix}", "column_name"])
    return pairs.selectExpr(
        "model_a",
        "model_b",
        "column_name",
        "n_current AS n_a",
        "n_compared AS n_b",
        "avg_a",
        "avg_b",
        "js_distance",
    )


def trailing_week_drift(
    spark: SparkSession, data_dir: str, *, days: int = 7
) -> DataFrame:
    """Compare each day with a trailing window of `days` days, using fixed bins from the column rules.

    With the default window, a persistent shift stays visible for a week. Gaps in the log do not break the comparison.
    """
    bin_specs = bin_specs_from_rules(
        read_table(spark, data_dir, "column_rules"), CONTINUOUS_COLS
    )
    log = read_daily_log(spark, data_dir)
    keys = ["day", "column_name"]
    counts = materialize(
        bucket_counts(log, ["day"], list(bin_specs), bin_specs).filter(
            "value IS NOT NULL"
        )
    )
    lookback = (
        Window.partitionBy("column_name")
        .orderBy(F.unix_date("day"))
        .rangeBetween(-days, -1)
    )
    coverage = (
        counts.select(*keys)
        .distinct()
        .withColumn("days_compared", F.count("*").over(lookback).cast("int"))
    )
    drift = divergence.compare_pairs(
        divergence.pair_with_previous_days(counts, keys, days), keys
    )
    return join_on(drift, coverage, keys).select(
        *keys, "n_current", "n_compared", "days_compared", "js_distance"
    )


def top_drifting_columns(
    spark: SparkSession, data_dir: str, *, top_n: int = 3
) -> DataFrame:
    """Return each day's `top_n` columns by drift, with the bin or category whose share grew most day over day."""
    log = read_daily_log(spark, data_dir)
    keys = ["day", "column_name"]
    counts = bucket_counts(
        log, ["day"], MONITORED_COLS, fit_bin_specs(log, CONTINUOUS_COLS)
    )
    drift = divergence.compare_pairs(
        divergence.pair_with_previous_days(counts, keys), keys, name_top_bucket=True
    )
    rank = F.row_number().over(
        Window.partitionBy("day").orderBy(
            F.round("js_distance", 9).desc(), "column_name"
        )
    )
    return (
        drift.filter("js_distance IS NOT NULL")
        .select(
            "day",
            rank.alias("place"),
            "column_name",
            "js_distance",
            "top_bucket",
            "share_before",
            "share_now",
        )
        .filter(F.col("place") <= top_n)
    )


def correlation_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily pairwise measurement correlations with the baseline to detect changed feature relationships."""
    keys = ["column_a", "column_b"]
    daily = moments.correlations(
        read_daily_log(spark, data_dir), ["day"], MEASUREMENT_COLS
    )
    baseline = moments.correlations(
        read_table(spark, data_dir, BASELINE_LOG), [], MEASUREMENT_COLS
    )
    joined_df = join_on(
        daily,
        baseline.selectExpr(*keys, "correlation AS baseline_correlation"),
        keys,
        "left",
    )
    return joined_df.withColumn("delta", F.expr("correlation - baseline_correlation"))


def category_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find models, positions, stadiums and sensors that are new or missing in the log relative to the baseline."""
    log = read_table(spark, data_dir, LOG)
    baseline = read_table(spark, data_dir, BASELINE_LOG)
    return value_churn(log, baseline, [MODEL, *SLICE_COLS, "sensor_id"], TIME)


def sensor_weekly_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each sensor's weekly means with its own baseline using Welch's t-statistic."""
    log = read_daily_log(spark, data_dir).withColumn(
        "week_start", to_utc_date(window_start(TIME, WEEK))
    )
    keys = ["sensor_id", "week_start"]
    weekly = moments.column_moments(
        log.filter("sensor_id IS NOT NULL"), keys, MEASUREMENT_COLS
    )
    baseline = moments.column_moments(
        read_table(spark, data_dir, BASELINE_LOG), ["sensor_id"], MEASUREMENT_COLS
    )
    return moments.compare_means(
        weekly, baseline, ["sensor_id", "column_name"]
    ).selectExpr(
        *keys,
        "column_name",
        "n",
        "mean AS avg",
        "baseline_n",
        "baseline_mean AS baseline_avg",
        "t_statistic",
    )


def recalibration_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean launch speed between consecutive sensor calibrations to find the root cause of a shift.

    A calibration is effective until the sensor's next one. Timestamp ties are resolved by keeping the highest ID.
    """
    return _calibration_periods(spark, data_dir).drop("previous_n")


def firmware_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean launch speed shift at calibration per firmware version to identify a faulty release.

    A single sensor's shift is mostly noise. Shifts are weighted by precision (inverse variance), derived
    from the play counts before and after each calibration.
    """
    weight = F.expr("1 / (1 / n + 1 / previous_n)")
    shifts = _calibration_periods(spark, data_dir).filter("shift IS NOT NULL")
    return shifts.groupBy("firmware").agg(
        F.count("*").alias("calibrations"),
        F.sum("n").alias("n"),
        (F.sum(weight * F.col("shift")) / F.sum(weight)).alias("shift"),
    )


def change_points(
    spark: SparkSession, data_dir: str, *, penalty: float = 15.0
) -> DataFrame:
    """Detect change points in daily mean launch speed and predicted catch rate, overall and per stadium."""
    slices = Slices.of("stadium")
    series_keys = ["column_name", *SLICE_KEYS]
    log = slices.split(read_daily_log(spark, data_dir))
    daily = slices.widen(
        moments.column_moments(log, ["day", *SPLIT_KEYS], ["launch_speed", PREDICTION])
    )
    return detect_change_points(
        moments.merge_moments(daily, [*series_keys, "day"]), series_keys, penalty
    )


def _calibration_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each calibration with the launch speed count and mean for its period and the previous period."""
    dated_df = read_table(spark, data_dir, "sensor_calibrations").filter(
        "calibrated_at IS NOT NULL"
    )
    calibrations = materialize(
        latest_per_key(dated_df, ["sensor_id", "calibrated_at"], ["calibration_id"])
    )
    readings = read_daily_log(spark, data_dir).filter(
        F.isnotnull("sensor_id") & is_finite("launch_speed")
    )
    period_starts = calibrations.selectExpr(
        "sensor_id", f"calibrated_at AS {TIME}", "calibration_id"
    )
    means = (
        asof_join(
            readings.select("sensor_id", TIME, "launch_speed"),
            period_starts,
            ["sensor_id"],
            TIME,
        )
        .groupBy("step.calibration_id")
        .agg(F.count("*").alias("n"), F.avg("launch_speed").alias("avg_launch_speed"))
    )
    # Wrap the stats in a struct so a null mean propagates to the next calibration instead of being skipped.
    periods = calibrations.join(means, "calibration_id", "left").withColumn(
        "own", F.struct("n", "avg_launch_speed")
    )
    fits_in_task = max_group_size(calibrations, ["sensor_id"]) <= MAX_PACKED_STEPS
    return with_previous_value(
        periods, ["sensor_id"], ["calibrated_at"], "own", "previous", fits_in_task
    ).selectExpr(
        *calibrations.columns,
        "coalesce(n, 0) AS n",
        "avg_launch_speed",
        "previous.n AS previous_n",
        "previous.avg_launch_speed AS previous_avg",
        "avg_launch_speed - previous.avg_launch_speed AS shift",
    )


def _read_log_with_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the timestamped log rows with all baseline rows. Baseline rows have a null `day`."""
    return read_daily_log(spark, data_dir).unionByName(
        read_table(spark, data_dir, BASELINE_LOG), allowMissingColumns=True
    )
