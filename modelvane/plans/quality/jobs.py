"""Model quality: classification metrics, score quality, slice analysis and late-arriving labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelvane.functions.values import finite
from modelvane.functions.windows import (
    HOUR,
    MICROS_PER_SECOND,
    SECONDS,
    micros_between,
    to_utc_date,
)
from modelvane.operators import classification, scores, segments
from modelvane.operators.classification import accuracy, is_correct
from modelvane.operators.groups import SLICE_KEYS, Slices, by_day, sums
from modelvane.operators.joins import lookup_join
from modelvane.operators.ordered import running_total
from modelvane.operators.verdicts import (
    count_overturned_verdicts,
    with_final_label,
    with_first_labeled_at,
    with_known_labels,
)
from modelvane.plans.catch_model import (
    ACCURACY_THRESHOLD,
    BASELINE_LOG,
    LABEL,
    LOADED,
    LOG,
    MODEL,
    PLAY,
    PREDICTION,
    ROLLOUT_DATE,
    SCORE,
    SLICE_COLS,
    TIME,
    read_daily_log,
    played_since,
)
from modelvane.session import materialize
from modelvane.sources.tables import read_table

HIT_TYPE_GROUPS = ("day", "model_id", *SLICE_KEYS)

# The classes of the hit-type models, in the order of their `class_scores`.
HIT_TYPES = ("grounder", "liner", "fly", "popup", "bunt")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix per day, model version and slice, to show which error types are increasing."""
    log_df = read_daily_log(spark, data_dir)
    slices = Slices.of(*SLICE_COLS)
    confusion_df = classification.confusion_counts(
        log_df, ["day", MODEL], PREDICTION, LABEL, slices, pool=MODEL
    )
    return confusion_df.select("day", MODEL, *SLICE_KEYS, LABEL, PREDICTION, "n")


def per_class_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily precision, recall and F1 score for each class of the hit-type models."""
    return _hit_type_scores(spark, data_dir, Slices()).drop(*SLICE_KEYS)


def averaged_class_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily accuracy and macro and weighted class scores of the hit-type models, overall and per surface."""
    return classification.averaged_scores(
        _hit_type_scores(spark, data_dir, Slices.of("surface")), HIT_TYPE_GROUPS
    )


def bootstrap_f1_intervals(
    spark: SparkSession, data_dir: str, *, seed: int = 0
) -> DataFrame:
    """Bootstrap 95% confidence intervals for daily F1 per model version, to separate real drops from sampling noise."""
    return classification.f1_intervals(
        read_daily_log(spark, data_dir), ["day", MODEL], PREDICTION, LABEL, seed
    )


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model version's calibration curve: mean score versus observed rate per score bin."""
    return scores.calibration_bins(
        read_table(spark, data_dir, LOG), [MODEL], SCORE, LABEL
    )


def daily_score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily log loss, Brier score and ROC AUC, to distinguish miscalibration from poor ranking."""
    return scores.score_quality(
        read_daily_log(spark, data_dir), ["day", MODEL], SCORE, LABEL
    )


def class_score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily log loss, Brier score, top-2 accuracy and confidence from the hit-type models' class scores."""
    log_df = by_day(read_table(spark, data_dir, "trajectory_log"), "scored_at")
    return scores.multiclass_score_quality(
        log_df, ["day", "model_id"], "class_scores", "actual_type", HIT_TYPES
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model version's errors at every decision threshold, and find the most accurate threshold."""
    return scores.sweep_thresholds(
        read_table(spark, data_dir, LOG), [MODEL], SCORE, LABEL
    )


def paired_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare model versions pairwise on the plays that both scored, to control for differences in input data."""
    pairs_df = classification.paired_outcomes(
        read_table(spark, data_dir, LOG), PLAY, MODEL, LOADED, PREDICTION, LABEL
    )
    return pairs_df.withColumnRenamed("n", "n_plays")


def accuracy_drop_by_slice(
    spark: SparkSession, data_dir: str, *, rollout: str = ROLLOUT_DATE
) -> DataFrame:
    """Decompose the accuracy change across a rollout into mix (traffic) and rate (accuracy) effects per slice."""
    log_df = read_table(spark, data_dir, LOG)
    slices = Slices.of(*SLICE_COLS)
    return segments.mix_and_rate_effects(
        log_df, slices, played_since(rollout), is_correct(PREDICTION, LABEL)
    )


def weak_slice_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the broadest slices of stadium, position, speed and hang time with error rates far above the model's average."""
    attributes = {
        "stadium": F.col("stadium"),
        "fielder_position": F.col("fielder_position"),
        "speed_band": F.floor(finite("launch_speed") / 10),
        "hang_band": F.floor(finite("hang_time")),
    }
    weak_slices_df = segments.find_weak_slices(
        read_table(spark, data_dir, LOG),
        [MODEL],
        attributes,
        is_correct(PREDICTION, LABEL),
    )
    return weak_slices_df.withColumnRenamed("overall_error_rate", "model_error_rate")


def reweighted_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily accuracy, reweighted by raking to the baseline's stadium and position distributions."""
    log_df = read_daily_log(spark, data_dir)
    baseline_df = read_table(spark, data_dir, BASELINE_LOG)
    raking_cols = ["stadium", "fielder_position"]
    return segments.raked_accuracy(
        log_df, baseline_df, ["day", MODEL], raking_cols, is_correct(PREDICTION, LABEL)
    )


def restated_accuracy(
    spark: SparkSession, data_dir: str, *, threshold: float = ACCURACY_THRESHOLD
) -> DataFrame:
    """Compare daily label coverage and accuracy before and after late label updates, and flag changes in alert status."""
    log_df = with_final_label(
        read_daily_log(spark, data_dir),
        read_table(spark, data_dir, "label_updates"),
        PLAY,
        LABEL,
    )
    accuracy_before = accuracy(PREDICTION, LABEL)
    accuracy_after = accuracy(PREDICTION, "final_label")
    return log_df.groupBy("day", MODEL).agg(
        F.count("*").alias("n"),
        F.count(is_correct(PREDICTION, LABEL)).alias("labeled_before"),
        F.count(is_correct(PREDICTION, "final_label")).alias("labeled_after"),
        accuracy_before.alias("accuracy_before"),
        accuracy_after.alias("accuracy_after"),
        ((accuracy_before < threshold) != (accuracy_after < threshold)).alias(
            "alert_changed"
        ),
    )


def accuracy_as_known(
    spark: SparkSession,
    data_dir: str,
    *,
    waits: Sequence[int] = (0, 1, 3, 7),
    threshold: float = ACCURACY_THRESHOLD,
) -> DataFrame:
    """Backtest each day's accuracy alert on point-in-time rows and labels, as of `waits` days after the day ended.

    This shows how long to wait before an alert is reliable, and whether it would have triggered at the time.
    """
    as_of_dates = F.array(
        *(F.date_add("day", lag_days) for lag_days in sorted(set(waits)))
    )
    log_df = with_known_labels(
        read_daily_log(spark, data_dir),
        read_table(spark, data_dir, "label_updates"),
        PLAY,
        LABEL,
        as_of_dates,
    )
    accuracy_score = accuracy(PREDICTION, "known_label")
    return (
        log_df.filter(to_utc_date(LOADED) <= F.col("known_on"))
        .groupBy("day", MODEL, F.date_diff("known_on", "day").alias("days_waited"))
        .agg(
            F.count("*").alias("n"),
            F.count(is_correct(PREDICTION, "known_label")).alias("labeled"),
            accuracy_score.alias("accuracy_score"),
            (accuracy_score < threshold).alias("triggered"),
        )
    )


def label_delay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily p50 and p90 hours from a play to its first label update, to show when accuracy stabilizes.

    `judged_rows` counts rows with a label update; `waiting_rows` counts rows with neither an update nor a logged label.
    """
    log_df = with_first_labeled_at(
        read_daily_log(spark, data_dir),
        read_table(spark, data_dir, "label_updates"),
        PLAY,
        LABEL,
    )
    delays_df = log_df.withColumn(
        "hours",
        micros_between(TIME, "first_labeled_at") / (SECONDS[HOUR] * MICROS_PER_SECOND),
    )
    count_aggs = F.count("*").alias("n"), F.count_if(
        F.isnull("hours") & F.isnull(LABEL)
    ).alias("waiting_rows")
    delays_df = materialize(delays_df.groupBy("day", "hours").agg(*count_aggs))
    labeled_count = F.expr("sum(if(hours IS NULL, 0, n)) AS judged_rows")
    counts_df = delays_df.groupBy("day").agg(
        *sums("n"), labeled_count, *sums("waiting_rows")
    )
    labeled_df = delays_df.filter("hours IS NOT NULL").select("day", "hours", "n")
    cumulative_df = running_total(labeled_df, ["day"], "hours", "n", "upto")
    cumulative_df = lookup_join(
        cumulative_df, counts_df.select("day", "judged_rows"), ["day"]
    )
    percentile_exprs = (
        f"min(if(upto * 10 >= judged_rows * {decile}, hours, NULL)) AS p{decile}0_hours"
        for decile in (5, 9)
    )
    percentiles_df = cumulative_df.groupBy("day").agg(*map(F.expr, percentile_exprs))
    return counts_df.join(percentiles_df, "day", "left")


def label_source_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often later updates overturn each source's labels, to distinguish label noise from model error."""
    return count_overturned_verdicts(
        read_table(spark, data_dir, "label_updates"), PLAY, LABEL, "label_source"
    )


def _hit_type_scores(spark: SparkSession, data_dir: str, slices: Slices) -> DataFrame:
    log_df = by_day(read_table(spark, data_dir, "trajectory_log"), "scored_at")
    confusion_df = classification.confusion_counts(
        log_df, ["day", "model_id"], "predicted_type", "actual_type", slices
    )
    return classification.class_scores(
        confusion_df, HIT_TYPE_GROUPS, "predicted_type", "actual_type"
    )
