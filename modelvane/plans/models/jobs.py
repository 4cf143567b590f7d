"""Scoring, data cleaning and model training on the inference log."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelvane.functions.statistics import threshold_class
from modelvane.functions.values import (
    clamp,
    finite,
    holds,
    is_complete,
    named,
    null,
    named_struct,
    total,
)
from modelvane.learning import isotonic, platt
from modelvane.learning.challenger import train_and_score
from modelvane.learning.clusters import Clusters
from modelvane.learning.discriminant import cross_fitted_scores
from modelvane.learning.gaussian import Gaussian, least_squares
from modelvane.learning.logistic import logistic_probability
from modelvane.operators.classification import accuracy, is_correct
from modelvane.operators.deliveries import latest_per_key
from modelvane.operators.groups import by_day, has_min_distinct_rows
from modelvane.operators.ordered import asof_join
from modelvane.operators.quantile_mapping import map_quantiles
from modelvane.operators.scores import score_quality
from modelvane.plans.catch_model import (
    BASELINE_LOG,
    LABEL,
    LOADED,
    LOG,
    MEASUREMENT_COLS,
    MODEL,
    PLAY,
    PREDICTION,
    ROLLOUT_DATE,
    SCORE,
    SLICE_COLS,
    TIME,
    VALID_RANGES,
    catch_log_odds,
    read_daily_log,
    played_since,
    reported_score,
)
from modelvane.session import materialize, create_small_df
from modelvane.sources.catalog import Namespace
from modelvane.sources.tables import read_table

logger = logging.getLogger(__name__)

# The 99.9th percentile of chi-squared with six degrees of freedom, one per measurement.
ANOMALY_CUTOFF = 22.458

_CLUSTER_MIX_SCHEMA = "day date, cluster_id int, day_rows bigint, centre array<double>, share double, baseline_share double"


def score_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every logged play with the fixed catch formula, and compare with the logged prediction."""
    feature_cols = "hang_time", "fielder_start_distance"
    score = F.when(
        is_complete(feature_cols), reported_score(catch_log_odds(*feature_cols))
    )
    prediction = threshold_class("new_probability")
    comparison_cols = {
        "new_prediction": prediction,
        "agrees": prediction == F.col(PREDICTION),
    }
    scored_df = read_table(spark, data_dir, LOG).withColumn("new_probability", score)
    return scored_df.select(
        PLAY, MODEL, LOADED, "new_probability", *named(comparison_cols)
    )


def clamp_to_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clamp measurements to their valid ranges, without dropping rows or imputing missing values."""
    clamped_cols = {name: clamp(name, *bounds) for name, bounds in VALID_RANGES.items()}
    clamped_count = total(
        holds(value != F.col(name)).cast("int") for name, value in clamped_cols.items()
    )
    return read_table(spark, data_dir, LOG).select(
        PLAY, MODEL, LOADED, *named(clamped_cols), clamped_count.alias("moved")
    )


def impute_hang_time(
    spark: SparkSession,
    data_dir: str,
    *,
    catalog: str | None = None,
    schema: str | None = None,
) -> DataFrame:
    """Impute missing hang times from launch angle and speed, using a linear regression fitted on the baseline.

    Saves `repaired_log`, where `hang_time_filled` flags imputed values. Returns the rows that were missing a hang time.
    """
    estimate = least_squares(
        read_table(spark, data_dir, BASELINE_LOG),
        "hang_time",
        ["launch_angle", "launch_speed"],
    )
    is_missing = finite("hang_time").isNull()
    is_imputed = F.col("hang_time_filled")
    imputed_value = F.when(is_missing, clamp(estimate, *VALID_RANGES["hang_time"]))
    updated_cols = {
        "hang_time": F.coalesce(imputed_value, "hang_time"),
        "hang_time_filled": imputed_value.isNotNull(),
    }
    table = Namespace.open(spark, catalog, schema).table("repaired_log")
    repaired_df = table.replace(
        read_table(spark, data_dir, LOG).withColumns(updated_cols)
    )
    imputed_hang_time = F.when(is_imputed, F.col("hang_time")).alias("filled_hang_time")
    return repaired_df.filter(is_imputed | is_missing).select(
        PLAY, MODEL, LOADED, imputed_hang_time
    )


def correct_sensor_shift(
    spark: SparkSession,
    data_dir: str,
    *,
    catalog: str | None = None,
    schema: str | None = None,
) -> DataFrame:
    """Correct for sensor recalibration by quantile-mapping each firmware's launch speeds to the baseline distribution.

    Each row gets its firmware from an as-of join with its sensor's calibrations. The log is saved as
    `speed_corrected_log`, where `is_corrected` flags corrected speeds and `logged_speed` keeps the originals. Rows
    without a firmware or a finite speed are left unchanged.
    """
    timestamped_df = read_table(spark, data_dir, "sensor_calibrations").filter(
        "calibrated_at IS NOT NULL"
    )
    calibrations_df = latest_per_key(
        timestamped_df, ["sensor_id", "calibrated_at"], ["calibration_id"]
    )
    firmware_df = materialize(
        calibrations_df.select(
            "sensor_id", F.unix_micros("calibrated_at").alias("_at"), "firmware"
        )
    )
    # Rows with a null timestamp sort before every calibration.
    log_df = read_table(spark, data_dir, LOG).withColumn(
        "_at", F.coalesce(F.unix_micros(TIME), F.lit(-(2**63)))
    )
    log_df = (
        asof_join(log_df, firmware_df, ["sensor_id"], "_at")
        .withColumn("firmware", F.col("step.firmware"))
        .drop("step", "_at")
    )

    mapped_df = map_quantiles(
        log_df,
        ["firmware"],
        "launch_speed",
        read_table(spark, data_dir, BASELINE_LOG),
        "_mapped",
    )
    updated_cols = {
        "launch_speed": F.coalesce("_mapped", "launch_speed"),
        "logged_speed": F.col("launch_speed"),
        "is_corrected": F.isnotnull("_mapped"),
    }
    table = Namespace.open(spark, catalog, schema).table("speed_corrected_log")
    speed_exprs = (
        "logged_speed AS launch_speed",
        "firmware",
        "is_corrected",
        "launch_speed AS corrected_speed",
    )
    return table.replace(
        mapped_df.withColumns(updated_cols).drop("_mapped")
    ).selectExpr(PLAY, MODEL, LOADED, *speed_exprs)


def concept_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure concept drift per day and model against a logistic regression fitted on the baseline.

    Without concept drift, the actual catch rate stays close to the expected rate and the Brier score close to the
    baseline's. If only the predicted rate deviates, the model is at fault.
    """
    is_valid = is_complete(MEASUREMENT_COLS) & F.col(LABEL).isin(0, 1)
    baseline_df = read_table(spark, data_dir, BASELINE_LOG).filter(is_valid)
    probability = logistic_probability(baseline_df, LABEL, MEASUREMENT_COLS)
    p = F.col("_probability")
    brier_score = F.avg((p - F.col(LABEL)) ** 2)
    (baseline_brier,) = (
        baseline_df.withColumn("_probability", probability).agg(brier_score).first()
    )
    metrics = {
        "n": F.count("*"),
        "actual_rate": F.avg(LABEL),
        "pred_catch_rate": F.avg(PREDICTION),
        "expected_rate": F.avg(p),
        "brier_score": brier_score,
        "expected_brier": F.avg(p * (1 - p)),
        "baseline_brier": F.lit(baseline_brier).cast("double"),
    }
    plays_df = (
        read_daily_log(spark, data_dir)
        .filter(is_valid)
        .withColumn("_probability", probability)
    )
    return plays_df.groupBy("day", MODEL).agg(*named(metrics))


def anomaly_scores(
    spark: SparkSession, data_dir: str, *, cutoff: float = ANOMALY_CUTOFF
) -> DataFrame:
    """Flag multivariate outliers that range checks miss, using squared Mahalanobis distance from the baseline."""
    gaussian = Gaussian.fit(read_table(spark, data_dir, BASELINE_LOG), MEASUREMENT_COLS)
    scored_df = read_table(spark, data_dir, LOG).select(
        PLAY, MODEL, LOADED, gaussian.distance_sq().alias("distance_sq")
    )
    return scored_df.withColumn("is_anomaly", F.col("distance_sq") > cutoff)


def recalibrate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit Platt scaling to each model version's scores, and report the reduction in log loss."""
    return platt.fit_platt_scaling(
        read_table(spark, data_dir, LOG), [MODEL], SCORE, LABEL
    )


def estimate_unlabeled_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily accuracy of unlabeled predictions, using isotonic calibration fitted on labeled rows."""
    log_df = read_table(spark, data_dir, LOG)
    is_unlabeled = (
        F.isnull(LABEL) & F.col(SCORE).between(0.0, 1.0) & F.col(PREDICTION).isin(0, 1)
    )
    unlabeled_df = (
        by_day(log_df.filter(is_unlabeled), TIME)
        .groupBy("day", MODEL, SCORE, PREDICTION)
        .agg(F.count("*").alias("n"))
    )
    calibrated_df = isotonic.with_fitted_rate(
        unlabeled_df,
        isotonic.fit_pools(log_df, [MODEL], SCORE, LABEL),
        [MODEL],
        SCORE,
        "rate",
    )
    return calibrated_df.groupBy("day", MODEL).agg(
        F.expr("sum(n) AS n_unlabeled"),
        F.expr("sum(n * rate) / sum(n) AS estimated_catch_rate"),
        F.expr(
            f"sum(n * if({PREDICTION} = 1, rate, 1 - rate)) / sum(n) AS estimated_accuracy"
        ),
    )


def drift_classifier(
    spark: SparkSession,
    data_dir: str,
    *,
    catalog: str | None = None,
    schema: str | None = None,
    change: str = ROLLOUT_DATE,
    min_plays: int = 100,
) -> DataFrame:
    """Detect multivariate drift by scoring rows with a classifier trained to separate those before and after `change`.

    Scores are cross-fitted by play to prevent leakage, and are null if either period has too few plays.
    They are saved as `drift_scores`, and their ROC AUC as `drift_scores_report`: 0.5 means no drift.
    """
    plays_df = read_daily_log(spark, data_dir).filter(is_complete(MEASUREMENT_COLS))
    is_after = played_since(change)
    if all(
        has_min_distinct_rows(plays_df.filter(period).select(PLAY), min_plays)
        for period in (is_after, ~is_after)
    ):
        scored_df = cross_fitted_scores(
            plays_df, MEASUREMENT_COLS, is_after, PLAY, "drift_score"
        )
    else:
        scored_df = plays_df.withColumn("drift_score", null())
    table = Namespace.open(spark, catalog, schema).table("drift_scores")
    saved_df = table.replace(
        scored_df.select(PLAY, MODEL, TIME, is_after.alias("is_after"), "drift_score")
    )
    periods_df = saved_df.withColumns(
        {"change": F.lit(change), "period": F.col("is_after").cast("int")}
    )
    quality_df = score_quality(periods_df, ["change"], "drift_score", "period")
    if report := table.beside("report").replace(quality_df).first():
        logger.info("drift as ROC area: %s", report.roc_auc)
    return saved_df


def cluster_mix_drift(
    spark: SparkSession, data_dir: str, *, clusters: int = 8, seed: int = 0
) -> DataFrame:
    """Cluster the baseline plays, and compare each day's cluster distribution with the baseline's.

    `centre` is the centroid in baseline z-scores. The result is empty if the baseline has too few distinct plays.
    """
    baseline_df = read_table(spark, data_dir, BASELINE_LOG).filter(
        is_complete(MEASUREMENT_COLS)
    )
    standardized_cols = named(
        Gaussian.fit(baseline_df, MEASUREMENT_COLS).standardized()
    )
    cluster_model = Clusters.fit(baseline_df.select(*standardized_cols), clusters, seed)
    if cluster_model is None:
        return create_small_df(spark, [], _CLUSTER_MIX_SCHEMA)
    plays_df = (
        read_daily_log(spark, data_dir)
        .filter(is_complete(MEASUREMENT_COLS))
        .select("day", *standardized_cols)
    )
    cluster_stats = [
        named_struct(
            cluster_id=F.lit(cluster_id),
            day_rows=F.count("*"),
            centre=F.lit(centroid),
            share=F.count_if(F.col("nearest") == cluster_id) / F.count("*"),
            baseline_share=F.lit(share),
        )
        for cluster_id, (centroid, share) in enumerate(
            zip(cluster_model.centres, cluster_model.shares)
        )
    ]
    daily_df = (
        plays_df.withColumn("nearest", cluster_model.nearest())
        .groupBy("day")
        .agg(F.array(*cluster_stats).alias("mix"))
    )
    return daily_df.select("day", F.inline("mix"))


def train_challenger_model(
    spark: SparkSession,
    data_dir: str,
    *,
    catalog: str | None = None,
    schema: str | None = None,
    split: str = "2025-06-05",
) -> DataFrame:
    """Train a challenger model on the labeled plays before `split`, and score the later plays as a test set.

    The scores are saved with the logged predictions as `challenger_scores`. `challenger_scores_report` compares
    the challenger's accuracy with each logged model's on the same rows.
    """
    log_df = read_table(spark, data_dir, LOG)
    train_df = log_df.filter(~played_since(split))
    test_df = log_df.filter(played_since(split))
    scored_df = train_and_score(
        train_df, test_df, MEASUREMENT_COLS, SLICE_COLS, LABEL, "challenger_probability"
    )
    prediction = threshold_class("challenger_probability").alias(
        "challenger_prediction"
    )
    table = Namespace.open(spark, catalog, schema).table("challenger_scores")
    saved_df = table.replace(
        scored_df.select(
            PLAY, MODEL, TIME, PREDICTION, LABEL, "challenger_probability", prediction
        )
    )
    metrics = {
        "n": F.count("*"),
        "logged_accuracy": accuracy(PREDICTION, LABEL),
        "challenger_accuracy": accuracy("challenger_prediction", LABEL),
    }
    labeled_df = saved_df.filter(is_correct(PREDICTION, LABEL).isNotNull())
    table.beside("report").replace(labeled_df.groupBy(MODEL).agg(*named(metrics)))
    return saved_df
