"""Unregularized logistic regression using Newton's method. Each iteration runs one fixed-size aggregation."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelvane.functions.statistics import sigmoid, softplus
from modelvane.functions.values import (
    column,
    is_complete,
    linear_combination,
    named,
    null,
)
from modelvane.learning.gaussian import Gaussian

# The fit has converged when the next step's predicted decrease in mean log loss is below this value.
_TOLERANCE = 1e-12


def logistic_probability(
    df: DataFrame, label: str, predictors: Sequence[str]
) -> Column:
    """Fit a maximum-likelihood logistic regression and return an expression for the probability of label 1.

    Trains on complete rows labelled 0 or 1. The result is null for all rows if either class is missing. If the
    classes are perfectly separable, the fit has a loss of effectively 0.
    """
    df = df.filter(is_complete(predictors) & column(label).isin(0, 1))
    moments = Gaussian.fit(df, [*predictors, label])
    if not 0 < moments.mean[-1] < 1:
        return null()
    scaled = [F.lit(1.0), *(moments.standardized()[name] for name in predictors)]
    features = {f"x{index}": value for index, value in enumerate(scaled)}
    design_df = df.select(*named(features), column(label).alias("y"))

    weights = np.zeros(len(features))
    step = np.zeros(len(features))
    best_loss = np.inf
    gain = np.inf
    while gain > _TOLERANCE:
        loss, neg_gradient, hessian = _derivatives(
            design_df, dict(zip(features, weights + step))
        )
        if loss <= best_loss:
            weights, best_loss = weights + step, loss
            step = np.linalg.lstsq(hessian, neg_gradient)[0]
            gain = neg_gradient @ step / 2
        elif np.isfinite(gain):
            step, gain = step / 2, gain / 2
        else:
            return null()
    intercept, *slopes = weights + step
    slopes = [slope / std if std else 0.0 for slope, std in zip(slopes, moments.stddev)]
    return sigmoid(moments.centred(slopes) + float(intercept))


def _derivatives(
    design_df: DataFrame, weights: dict[str, float]
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the mean log loss, its negative gradient and its Hessian at `weights`."""
    names = list(weights)
    upper = np.triu_indices(len(weights))
    log_odds = F.col("log_odds")
    scored_df = design_df.withColumn(
        "log_odds", linear_combination(weights)
    ).withColumn("q", sigmoid(log_odds))
    loss, neg_gradient, entries = scored_df.agg(
        F.avg(softplus(log_odds) - F.col("y") * log_odds),
        F.expr(f"array({', '.join(f'avg((y - q) * {name})' for name in names)})"),
        F.expr(
            f"array({', '.join(f'avg(q * (1 - q) * {names[i]} * {names[j]})' for i, j in zip(*upper))})"
        ),
    ).first()
    hessian = np.zeros((len(names), len(names)))
    hessian[upper] = hessian.T[upper] = entries
    return loss, np.array(neg_gradient), hessian
