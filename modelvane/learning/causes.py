"""Attribute a drop in accuracy relative to the baseline to its likely causes.

Causes often co-occur, so they are isolated sequentially, each by comparing equivalent rows.
The contributions sum to the total drop.

traffic_mix           loss predicted by applying per-segment baseline accuracy to the group's segment mix
bad_batch             accuracy regained by excluding faulty rows
sensor_recalibration  accuracy regained by also excluding recalibrated sensors, which leaves the control rows
label_changes         accuracy regained with late-arriving labels, plus the loss on the controls of a reference
                      model fit on the baseline: no model can be accurate if labels stop depending on the inputs
model_rollout         the residual, if the model is not in the baseline
unexplained           the residual, if the model is in the baseline
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from modelvane.functions.statistics import threshold_class
from modelvane.functions.values import column, named, named_struct
from modelvane.learning.gaussian import least_squares
from modelvane.operators.classification import is_correct
from modelvane.operators.joins import Lookup, join_on
from modelvane.session import materialize

# SQL expressions per cause: the accuracy lost, and the fraction of rows affected (NULL if not applicable).
_CAUSES = {
    "traffic_mix": ("baseline_accuracy - expected", "NULL"),
    "bad_batch": ("shortfall - sound_shortfall", "faulty_share"),
    "sensor_recalibration": (
        "sound_shortfall - control_shortfall",
        "recalibrated_share",
    ),
    "label_changes": ("restated - accuracy + yardstick_shortfall", "relabeled_share"),
    "model_rollout": (
        "if(is_known, 0, control_shortfall - yardstick_shortfall)",
        "if(is_known, 0D, 1D)",
    ),
    "unexplained": ("if(is_known, control_shortfall - yardstick_shortfall, 0)", "NULL"),
}

# Pseudo-count used to shrink small-sample estimates toward a broader estimate.
_PRIOR_ROWS = 20


@dataclass(frozen=True)
class RootCauseAnalysis:
    """Attributes accuracy loss to causes. The fields name columns present in both the log and the baseline."""

    model: str
    prediction: str
    label: str
    features: Sequence[str]
    segments: Sequence[str]

    def rank(
        self, log_df: DataFrame, baseline_df: DataFrame, threshold: float
    ) -> DataFrame:
        """Return one row per `cause`, ranked by `accuracy_lost`, for each day and model below `threshold`.

        `log_df` must contain `day`, `final_label`, `is_faulty` and `is_recalibrated`. `controls` is the number of
        control rows used to estimate the later causes.
        """
        reference_pred = threshold_class(
            least_squares(baseline_df, self.label, self.features)
        )
        expected_df, overall = self._expectations(baseline_df, reference_pred)
        daily_df = self._shortfalls(
            Lookup(expected_df, self.segments).join(log_df).fillna(overall),
            reference_pred,
        )
        known_models_df = baseline_df.select(
            self.model, F.lit(True).alias("is_known")
        ).distinct()
        causes = [
            named_struct(
                cause=F.lit(cause),
                accuracy_lost=F.expr(loss_sql),
                affected_share=F.expr(share_sql),
            )
            for cause, (loss_sql, share_sql) in _CAUSES.items()
        ]
        rank_window = Window.partitionBy("day", self.model).orderBy(
            F.desc("accuracy_lost"), "cause"
        )
        return (
            join_on(
                daily_df.filter(column("accuracy") < threshold),
                known_models_df,
                [self.model],
                "left",
            )
            .withColumn("baseline_accuracy", F.lit(overall["expected"]))
            .select(
                "day",
                self.model,
                "n",
                "controls",
                "accuracy",
                "baseline_accuracy",
                F.inline(F.array(*causes)),
            )
            .withColumn("rank", F.row_number().over(rank_window))
        )

    def _expectations(
        self, baseline_df: DataFrame, reference_pred: Column
    ) -> tuple[DataFrame, dict[str, float]]:
        """Compute the baseline accuracy of the monitored and reference models, per segment and overall.

        Expected accuracy defaults to 1 if the baseline has no labels.
        """
        predictions = {
            "expected": column(self.prediction),
            "yardstick_expected": reference_pred,
        }
        outcomes = {
            name: is_correct(prediction, self.label)
            for name, prediction in predictions.items()
        }
        counts = {
            name: named_struct(n=F.count(correct), hits=F.count_if(correct))
            for name, correct in outcomes.items()
        }
        segments_df = materialize(
            baseline_df.groupBy(*self.segments).agg(*named(counts))
        )
        rate_exprs = (
            f"coalesce(try_divide(sum({name}.hits), sum({name}.n)), 1D) AS {name}"
            for name in predictions
        )
        overall = segments_df.selectExpr(*rate_exprs).first().asDict()
        smoothed = {
            name: (column(name).hits + _PRIOR_ROWS * rate)
            / (column(name).n + _PRIOR_ROWS)
            for name, rate in overall.items()
        }
        return segments_df.withColumns(smoothed), overall

    def _shortfalls(self, log_df: DataFrame, reference_pred: Column) -> DataFrame:
        """Compute expected minus actual accuracy per day and model, for all, non-faulty and control rows."""
        label = F.coalesce("final_label", self.label)
        correct, restated = (
            is_correct(self.prediction, target).cast("int")
            for target in (self.label, label)
        )
        shortfall = column("expected") - restated
        reference_shortfall = column("yardstick_expected") - is_correct(
            reference_pred, label
        ).cast("int")
        is_valid = F.expr("NOT is_faulty")
        is_control = F.expr("NOT is_faulty AND NOT is_recalibrated")
        metrics = {
            "accuracy": correct,
            "restated": restated,
            "expected": column("expected"),
            "shortfall": shortfall,
            "sound_shortfall": F.when(is_valid, shortfall),
            "control_shortfall": F.when(is_control, shortfall),
            "yardstick_shortfall": F.when(is_control, reference_shortfall),
            "faulty_share": column("is_faulty").cast("int"),
            "recalibrated_share": column("is_recalibrated").cast("int"),
            "relabeled_share": (label != column(self.label)).cast("int"),
        }
        counts = {
            "n": F.count("*"),
            "sound": F.count_if(is_valid),
            "controls": F.count_if(is_control),
        }
        grouped = log_df.filter(correct.isNotNull()).groupBy("day", self.model)
        grouped = grouped.agg(
            *named(counts),
            *(F.avg(value).alias(name) for name, value in metrics.items()),
        )
        smoothed = {
            name: self._steadied(name)
            for name in ("control_shortfall", "yardstick_shortfall")
        }
        # Attribute no loss to a cause that has no comparison group: without controls, recalibration contributes 0.
        return grouped.withColumns(smoothed).withColumns(
            {
                "sound_shortfall": F.expr(
                    "coalesce(sound_shortfall, control_shortfall, 0D)"
                ),
                "control_shortfall": F.expr(
                    "coalesce(control_shortfall, sound_shortfall, 0D)"
                ),
                "yardstick_shortfall": F.expr("coalesce(yardstick_shortfall, 0D)"),
            }
        )

    def _steadied(self, mean_col: str) -> Column:
        """Shrink a day's mean over control rows toward the model's cumulative mean through that day.

        The prior weight is proportional to the fraction of non-faulty rows that are not controls.
        """
        running_window = Window.partitionBy(self.model).orderBy("day")
        n_controls = column("controls")
        daily_sum = F.coalesce(n_controls * column(mean_col), F.lit(0.0))
        prior = F.try_divide(
            F.sum(daily_sum).over(running_window),
            F.sum(n_controls).over(running_window),
        )
        weight = _PRIOR_ROWS * (
            1 - F.coalesce(F.try_divide(n_controls, "sound"), F.lit(0.0))
        )
        return F.when(weight == 0, column(mean_col)).otherwise(
            (daily_sum + weight * prior) / (n_controls + weight)
        )
