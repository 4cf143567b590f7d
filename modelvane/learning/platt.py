"""Per-group score calibration with Platt scaling (Platt 1999), fitted for all groups at once.

Labels are counted per score. A fit on binned scores, one small task per group, gives an initial
estimate that is usually accurate to many digits. Newton steps on the exact counts then refine it,
with one aggregation per step.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelvane.functions.statistics import logit, sigmoid, softplus
from modelvane.functions.values import column, named, named_struct
from modelvane.operators.groups import apply_per_group, sums
from modelvane.operators.joins import Lookup
from modelvane.operators.scores import label_counts
from modelvane.session import materialize

# Logits lie between -9.3 and 9.3, so a group has at most 4,800 bins.
BINS_PER_LOGIT = 256

# A fit has converged when the next step's predicted relative decrease in loss is below this value.
_TOLERANCE = 1e-11
_MAX_STEPS = 200


def fit_platt_scaling(
    df: DataFrame,
    keys: Sequence[str],
    score: str,
    label: str,
    bins_per_logit: float = BINS_PER_LOGIT,
) -> DataFrame:
    """Fit each group and return its `n`, `intercept`, `slope`, `log_loss_before` and `log_loss_after`.

    The calibrated score is sigmoid(intercept + slope * logit(score)), fitted to minimize log loss. If a
    class is missing or the scores perfectly separate the classes, no minimum exists and the fit is null.
    """
    x = column("x")
    counts_df = materialize(
        label_counts(df, keys, score, label, logit(score).alias("x"))
    )
    class_bounds = {
        f"{prefix}_{count_col}": agg_func(F.when(column(count_col) > 0, x))
        for prefix, agg_func in {"lowest": F.min, "highest": F.max}.items()
        for count_col in ("positives", "negatives")
    }
    bins_df = counts_df.groupBy(*keys, F.floor(x * bins_per_logit).alias("bin")).agg(
        *sums("positives", "negatives"),
        F.expr("sum(x * (positives + negatives)) / sum(positives + negatives)").alias(
            "x"
        ),
        _log_loss(x).alias("loss"),
        *named(class_bounds),
    )
    initial_df = materialize(
        apply_per_group(
            bins_df,
            keys,
            _start,
            "n bigint, log_loss_before double, a double, b double",
        )
    )
    fits_df = initial_df.where("a IS NULL").select(*keys, "n", "log_loss_before")
    state_df = initial_df.where("a IS NOT NULL").selectExpr(
        *keys,
        "n",
        "log_loss_before",
        "struct(a, b, double('inf') AS loss, 0D AS da, 0D AS db, 0D AS gain) AS fit",
    )
    is_active = F.expr(f"coalesce(fit.gain > {_TOLERANCE} * fit.loss, false)")
    for _ in range(_MAX_STEPS):
        state_df = materialize(_newton_step(counts_df, state_df, keys))
        fits_df = fits_df.unionByName(
            state_df.where(~is_active), allowMissingColumns=True
        )
        state_df = state_df.where(is_active)
        if state_df.isEmpty():
            loss_sql = "if(fit IS NULL, NULL, least(fit.loss / n, log_loss_before)) AS log_loss_after"
            return fits_df.selectExpr(
                *keys,
                "n",
                "fit.a AS intercept",
                "fit.b AS slope",
                "log_loss_before",
                loss_sql,
            )
    raise ArithmeticError(f"the logistic fit did not converge in {_MAX_STEPS} steps")


def _log_loss(log_odds: Column) -> Column:
    return F.sum(
        column("positives") * softplus(-log_odds)
        + column("negatives") * softplus(log_odds)
    )


def _start(bins: pd.DataFrame) -> list[tuple]:
    """Estimate one group's initial coefficients with damped Newton steps on its binned scores."""
    positives = bins["positives"].to_numpy()
    negatives = bins["negatives"].to_numpy()
    counts = positives + negatives
    summary = counts.sum(), bins["loss"].sum() / counts.sum()
    labels_overlap = (
        bins["lowest_positives"].min() < bins["highest_negatives"].max()
        and bins["lowest_negatives"].min() < bins["highest_positives"].max()
    )
    if not labels_overlap:
        return [(*summary, None, None)]
    design = np.column_stack([np.ones(len(bins)), bins["x"]])

    def compute_loss(weights: np.ndarray) -> float:
        return positives @ np.logaddexp(
            0, -design @ weights
        ) + negatives @ np.logaddexp(0, design @ weights)

    weights = np.zeros(2)
    for _ in range(12):
        p = np.exp(-np.logaddexp(0, -design @ weights))
        step = np.linalg.lstsq(
            design.T * (counts * p * (1 - p)) @ design,
            design.T @ (positives - counts * p),
        )[0]
        weights = min(
            (weights + step / 2**halvings for halvings in range(8)), key=compute_loss
        )
    return [(*summary, *weights)]


def _newton_step(
    counts_df: DataFrame, state_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Run one Newton iteration with backtracking for each group.

    If the pending step (`da`, `db`) does not increase the loss, accept it and compute the next one.
    Otherwise, halve it.
    """
    fit = column("fit")
    x = column("x")
    count = column("positives") + column("negatives")
    a, b = fit.a + fit.da, fit.b + fit.db
    log_odds = a + b * x
    residual = column("positives") - count * sigmoid(log_odds)
    curvature = count * sigmoid(log_odds) * sigmoid(-log_odds)
    derivatives = {
        "ga": residual,
        "gb": residual * x,
        "haa": curvature,
        "hab": curvature * x,
        "hbb": curvature * x * x,
    }
    da = F.expr("try_divide(hbb * ga - hab * gb, haa * hbb - hab * hab)")
    db = F.expr("try_divide(haa * gb - hab * ga, haa * hbb - hab * hab)")
    accepted = named_struct(
        a=a,
        b=b,
        loss="loss",
        da=da,
        db=db,
        gain=(column("ga") * da + column("gb") * db) / 2,
    )
    halved = named_struct(
        a=fit.a, b=fit.b, loss=fit.loss, da=fit.da / 2, db=fit.db / 2, gain=fit.gain / 2
    )
    return (
        Lookup(state_df, keys)
        .join(counts_df, "inner")
        .groupBy(*state_df.columns)
        .agg(
            _log_loss(log_odds).alias("loss"),
            *(F.sum(term).alias(name) for name, term in derivatives.items()),
        )
        .withColumn(
            "fit", F.when(column("loss") <= fit.loss, accepted).otherwise(halved)
        )
        .select(*state_df.columns)
    )
