"""Classification metrics. Rows with a null label or prediction are excluded from every metric."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelvane.functions.values import ColumnOrName, column, named, named_struct
from modelvane.operators.groups import Slices, sums

CLASS_SCORES = ("precision", "recall", "f1")

# Comparisons pivot up to this many models into columns, which avoids a shuffle of all items.
MAX_PIVOTED_MODELS = 32


def is_correct(prediction_col: ColumnOrName, label_col: ColumnOrName) -> Column:
    """Return whether the prediction equals the label, or null if either is null."""
    return column(prediction_col) == column(label_col)


def outcome_counts(
    prediction_col: ColumnOrName, label_col: ColumnOrName
) -> dict[str, Column]:
    """Return the additive aggregates used to compute accuracy: `n`, `labeled` and `correct`."""
    correct = is_correct(prediction_col, label_col)
    return {
        "n": F.count("*"),
        "labeled": F.count(correct),
        "correct": F.count_if(correct),
    }


def accuracy(prediction_col: ColumnOrName, label_col: ColumnOrName) -> Column:
    """Return an aggregate for the fraction of correct predictions, which is null if no rows are labeled."""
    return F.avg(is_correct(prediction_col, label_col).cast("int"))


def confusion_counts(
    df: DataFrame,
    keys: Sequence[str],
    prediction_col: str,
    label_col: str,
    slices: Slices,
    pool: str | None = None,
) -> DataFrame:
    """Count rows (`n`) for each observed combination of group, slice, label and prediction."""
    labeled_df = df.where(
        column(prediction_col).isNotNull() & column(label_col).isNotNull()
    )
    return slices.totals(
        labeled_df, [*keys, label_col, prediction_col], {"n": F.count("*")}, pool
    )


def class_scores(
    confusion_df: DataFrame, keys: Sequence[str], prediction_col: str, label_col: str
) -> DataFrame:
    """Compute tp, fp, fn, precision, recall and F1 per group and `class_name`. A zero denominator gives null."""
    n_correct = F.when(is_correct(prediction_col, label_col), column("n")).otherwise(0)
    n_incorrect = column("n") - n_correct
    zero = F.lit(0)
    label_counts = named_struct(
        class_name=label_col, tp=n_correct, fp=zero, fn=n_incorrect
    )
    prediction_counts = named_struct(
        class_name=prediction_col, tp=zero, fp=n_incorrect, fn=zero
    )
    tp, fp, fn = map(column, ("tp", "fp", "fn"))
    return (
        confusion_df.select(*keys, F.inline(F.array(label_counts, prediction_counts)))
        .groupBy(*keys, "class_name")
        .agg(*sums("tp", "fp", "fn"))
        .withColumns(
            {
                "precision": F.try_divide(tp, tp + fp),
                "recall": F.try_divide(tp, tp + fn),
                "f1": F.try_divide(2 * tp, 2 * tp + fp + fn),
            }
        )
    )


def averaged_scores(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute accuracy and the macro and support-weighted averages of `class_scores`, treating null scores as 0."""
    support = column("tp") + column("fn")
    values = {name: F.coalesce(name, F.lit(0.0)) for name in CLASS_SCORES}
    return scores.groupBy(*keys).agg(
        F.sum(support).alias("n"),
        (F.sum("tp") / F.sum(support)).alias("accuracy_score"),
        *(F.avg(value).alias(f"macro_{name}") for name, value in values.items()),
        *(
            (F.sum(value * support) / F.sum(support)).alias(f"weighted_{name}")
            for name, value in values.items()
        ),
    )


def f1_intervals(
    df: DataFrame,
    keys: Sequence[str],
    prediction_col: str,
    label_col: str,
    seed: int = 0,
    confidence: float = 0.95,
    n_resamples: int = 10_000,
    min_rows: int = 30,
) -> DataFrame:
    """Compute `n`, the `f1` of class 1 and its bootstrap confidence interval (null below `min_rows`) per group.

    Resampling rows only changes the counts of true positives, errors and true negatives. Each resample
    is therefore one multinomial draw over those three counts, and its cost is independent of the row count.
    """
    quantiles = [(1 - confidence) / 2, (1 + confidence) / 2]

    def bootstrap_interval(
        group_seed: int, n: int, tp: int, errors: int
    ) -> np.ndarray | None:
        if n < min_rows:
            return None
        probabilities = np.array([tp, errors, n - tp - errors]) / n
        sampled_tp, sampled_errors, _ = (
            np.random.default_rng(group_seed)
            .multinomial(n, probabilities, n_resamples)
            .T
        )
        return np.quantile(
            2 * sampled_tp / np.maximum(2 * sampled_tp + sampled_errors, 1),
            quantiles,
            method="inverted_cdf",
        )

    @F.pandas_udf("array<double>")
    def bootstrap_udf(groups: pd.DataFrame) -> pd.Series:
        return pd.Series(
            [bootstrap_interval(*group) for group in groups.itertuples(index=False)]
        )

    predicted, actual, tp, bounds = map(
        column, (prediction_col, label_col, "tp", "bounds")
    )
    counts = (
        df.where(predicted.isin(0, 1) & actual.isin(0, 1))
        .groupBy(*keys)
        .agg(
            F.count("*").alias("n"),
            F.count_if((predicted == 1) & (actual == 1)).alias("tp"),
            F.count_if(predicted != actual).alias("errors"),
        )
    )
    group_seed = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 1)
    return counts.withColumn(
        "bounds", bootstrap_udf(F.struct(group_seed, "n", "tp", "errors"))
    ).select(
        *keys,
        "n",
        (2 * tp / F.greatest(2 * tp + column("errors"), F.lit(1))).alias("f1"),
        bounds[0].alias("f1_low"),
        bounds[1].alias("f1_high"),
    )


def paired_outcomes(
    df: DataFrame,
    item_col: str,
    model_col: str,
    delivered_at_col: str,
    prediction_col: str,
    label_col: str,
    max_pivoted: int = MAX_PIVOTED_MODELS,
) -> DataFrame:
    """Compute the contingency table and McNemar's statistic for each model pair, over the items both scored.

    A model is correct on an item if all its latest labeled deliveries are correct. Items are first counted
    by outcome pattern, so models are paired once per pattern rather than once per item.
    """
    correct = is_correct(prediction_col, label_col)
    # The lowest bit flags an incorrect prediction, so the maximum is the latest delivery and ties count as incorrect.
    sort_key = F.unix_micros(column(delivered_at_col)) * 2 + (~correct).cast("int")
    deliveries = df.where(correct.isNotNull()).select(
        column(item_col), column(model_col), sort_key
    )
    patterns = _outcome_patterns(deliveries.toDF("item", "model", "stamp"), max_pivoted)
    pairs = patterns.withColumn("a", F.explode("pattern")).withColumn(
        "b", F.explode("pattern")
    )
    a, b = F.col("a.is_right"), F.col("b.is_right")
    cells = {
        "both_right": a & b,
        "only_a_right": a & ~b,
        "only_b_right": ~a & b,
        "both_wrong": ~a & ~b,
    }
    only_a = column("only_a_right")
    only_b = column("only_b_right")
    return (
        pairs.where("a.model < b.model")
        .groupBy(F.col("a.model").alias("model_a"), F.col("b.model").alias("model_b"))
        .agg(
            *sums("n"),
            *(
                F.sum(cell.cast("int") * column("n")).alias(name)
                for name, cell in cells.items()
            ),
        )
        .withColumn(
            "mcnemar_statistic", F.try_divide((only_a - only_b) ** 2, only_a + only_b)
        )
    )


def _outcome_patterns(deliveries: DataFrame, max_pivoted: int) -> DataFrame:
    """Count items (`n`) per `pattern`, an array of the models that scored an item and their `is_right` flags."""
    models = [
        row.model for row in deliveries.select("model").distinct().take(max_pivoted + 1)
    ]
    if not 0 < len(models) <= max_pivoted:
        outcomes = deliveries.groupBy("item", "model").agg(
            (F.max("stamp") % 2 == 0).alias("is_right")
        )
        pattern = F.sort_array(F.collect_list(F.struct("model", "is_right"))).alias(
            "pattern"
        )
        return (
            outcomes.groupBy("item")
            .agg(pattern)
            .groupBy("pattern")
            .agg(F.count("*").alias("n"))
        )
    max_sort_keys = (
        F.max(F.when(column("model") == model, column("stamp"))) for model in models
    )
    correct_flags = {
        f"_right{index}": sort_key % 2 == 0
        for index, sort_key in enumerate(max_sort_keys)
    }
    counts = (
        deliveries.groupBy("item")
        .agg(*named(correct_flags))
        .groupBy(*correct_flags)
        .agg(F.count("*").alias("n"))
    )
    outcomes = F.array(
        *(
            named_struct(model=F.lit(model), is_right=name)
            for model, name in zip(models, correct_flags)
        )
    )
    return counts.select(
        F.filter(outcomes, lambda outcome: outcome.is_right.isNotNull()).alias(
            "pattern"
        ),
        "n",
    )
