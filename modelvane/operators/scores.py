"""Evaluation metrics for predicted probabilities. Binary metrics use rows with a score in [0, 1] and a 0/1 label."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from modelvane.functions.values import all_of, column, total
from modelvane.operators.ordered import running_total

# Log loss clips the probability of the true label to this lower bound.
MIN_PROBABILITY = 1e-15


def label_counts(
    df: DataFrame,
    keys: Sequence[str],
    score_col: str,
    label_col: str,
    bucket: Column,
    *extra_aggs: Column,
) -> DataFrame:
    """Count `positives` and `negatives` per group and `bucket`, an aliased expression of the score."""
    label = column(label_col)
    return (
        df.filter(column(score_col).between(0.0, 1.0) & label.isin(0, 1))
        .groupBy(*keys, bucket)
        .agg(
            F.count_if(label == 1).alias("positives"),
            F.count_if(label == 0).alias("negatives"),
            *extra_aggs,
        )
    )


def score_quality(
    df: DataFrame, keys: Sequence[str], score_col: str, label_col: str
) -> DataFrame:
    """Compute `n`, `log_loss`, `brier_score` and exact `roc_auc` per group. Tied pairs count as 0.5 in the AUC."""
    counts = label_counts(
        df, keys, score_col, label_col, column(score_col).alias("score")
    )
    ranked = running_total(counts, keys, "score", "negatives", "negatives_upto")
    p = column("score")
    positives = column("positives")
    negatives = column("negatives")

    def mean_loss(positive_loss: Column, negative_loss: Column) -> Column:
        return F.sum(positives * positive_loss + negatives * negative_loss) / F.sum(
            positives + negatives
        )

    mann_whitney_u = F.sum(positives * (column("negatives_upto") - negatives / 2))
    return ranked.groupBy(*keys).agg(
        F.sum(positives + negatives).alias("n"),
        mean_loss(_negative_log_likelihood(p), _negative_log_likelihood(1 - p)).alias(
            "log_loss"
        ),
        mean_loss((1 - p) ** 2, p**2).alias("brier_score"),
        F.try_divide(
            mann_whitney_u, F.sum(positives).cast("double") * F.sum(negatives)
        ).alias("roc_auc"),
    )


def multiclass_score_quality(
    df: DataFrame,
    keys: Sequence[str],
    scores_col: str,
    label_col: str,
    classes: Sequence[str],
) -> DataFrame:
    """Compute `n`, `log_loss`, `brier_score`, `top2_accuracy` and top-class `mean_confidence` per group.

    `scores_col` is an array in the order of `classes`. Only rows with a score in [0, 1] for every class
    and a label in `classes` are included. A tie for second place counts as a top-2 miss.
    """
    class_scores = [F.get(column(scores_col), index) for index in range(len(classes))]
    has_valid_scores = (F.size(column(scores_col)) == len(classes)) & all_of(
        score.between(0.0, 1.0) for score in class_scores
    )
    label_score_expr = F.coalesce(
        *(
            F.when(column(label_col) == name, score)
            for name, score in zip(classes, class_scores)
        )
    )
    label_score = column("_own_score")
    return (
        df.filter(has_valid_scores & column(label_col).isin(list(classes)))
        .withColumn("_own_score", label_score_expr)
        .groupBy(*keys)
        .agg(
            F.count("*").alias("n"),
            F.avg(_negative_log_likelihood(label_score)).alias("log_loss"),
            F.avg(
                total(score * score for score in class_scores) - 2 * label_score + 1
            ).alias("brier_score"),
            F.avg(
                (
                    total((score >= label_score).cast("int") for score in class_scores)
                    <= 2
                ).cast("int")
            ).alias("top2_accuracy"),
            F.avg(F.array_max(column(scores_col))).alias("mean_confidence"),
        )
    )


def calibration_bins(
    df: DataFrame,
    keys: Sequence[str],
    score_col: str,
    label_col: str,
    num_bins: int = 10,
) -> DataFrame:
    """Compute the mean score and observed positive rate per score bin, plus the group's expected calibration error."""
    score_bin = (
        F.least(F.floor(column(score_col) * num_bins), F.lit(num_bins - 1))
        .cast("int")
        .alias("band")
    )
    counts = label_counts(
        df,
        keys,
        score_col,
        label_col,
        score_bin,
        F.avg(column(score_col)).alias("mean_score"),
    )
    n = column("positives") + column("negatives")
    observed_rate = column("positives") / n
    group_window = Window.partitionBy(*keys)
    ece = F.sum(n * F.abs(column("mean_score") - observed_rate)).over(
        group_window
    ) / F.sum(n).over(group_window)
    return counts.select(
        *keys,
        "band",
        n.alias("n"),
        "mean_score",
        observed_rate.alias("observed_rate"),
        ece.alias("calibration_error"),
    )


def sweep_thresholds(
    df: DataFrame, keys: Sequence[str], score_col: str, label_col: str
) -> DataFrame:
    """Compute the confusion matrix and accuracy at every integer `cutoff_percent`.

    Scores at or above the cutoff are predicted positive. `is_best` marks the highest accuracy, with ties
    broken by the cutoff nearest 50, then the lower cutoff. Each row is counted once, under the highest
    cutoff it meets, and the counts are then summed cumulatively.
    """
    # 0.29 * 100 is less than 29 in floating point, so compare the score with the nearest cutoff directly.
    nearest_cutoff = F.floor(column(score_col) * 100 + 0.5).cast("int")
    cutoff_bucket = (
        nearest_cutoff - (column(score_col) < nearest_cutoff / 100).cast("int")
    ).alias("reached")
    counts_by_cutoff = F.map_from_entries(
        F.collect_list(F.struct("reached", F.struct("positives", "negatives")))
    )
    dense_counts = (
        label_counts(df, keys, score_col, label_col, cutoff_bucket)
        .groupBy(*keys)
        .agg(counts_by_cutoff.alias("counts"))
        .withColumn("cutoff_percent", F.explode(F.sequence(F.lit(0), F.lit(100))))
        .withColumn("counts", F.try_element_at("counts", "cutoff_percent"))
    )
    cutoff_window = Window.partitionBy(*keys).orderBy("cutoff_percent")
    predicted_positive_window = cutoff_window.rowsBetween(
        Window.currentRow, Window.unboundedFollowing
    )
    predicted_negative_window = cutoff_window.rowsBetween(Window.unboundedPreceding, -1)
    confusion_counts = {
        "tp": F.sum("counts.positives").over(predicted_positive_window),
        "fp": F.sum("counts.negatives").over(predicted_positive_window),
        "fn": F.sum("counts.positives").over(predicted_negative_window),
        "tn": F.sum("counts.negatives").over(predicted_negative_window),
    }
    rank_window = Window.partitionBy(*keys).orderBy(
        F.expr("fp + fn"), F.expr("abs(cutoff_percent - 50)"), "cutoff_percent"
    )
    return dense_counts.select(
        *keys,
        "cutoff_percent",
        *(
            F.coalesce(count, F.lit(0)).alias(name)
            for name, count in confusion_counts.items()
        ),
    ).withColumns(
        {
            "accuracy": F.expr("(tp + tn) / (tp + fp + fn + tn)"),
            "is_best": F.row_number().over(rank_window) == 1,
        }
    )


def _negative_log_likelihood(probability: Column) -> Column:
    return -F.ln(F.greatest(probability, F.lit(MIN_PROBABILITY)))
