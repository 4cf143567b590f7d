"""Two-pass binary classification using regularized discriminant analysis (Friedman 1989).

Each column is first transformed to normal scores using a few quantiles, which limits the effect of outliers
and skew. The classes are then separated by their means, variances and correlations.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import groupby, pairwise
from statistics import NormalDist, fmean

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelvane.functions.statistics import sigmoid
from modelvane.functions.values import column, is_complete, number_literal, quoted
from modelvane.learning.gaussian import Gaussian
from modelvane.session import with_codegen_barrier, run_concurrently

_KNOT_QUANTILES = [0.001, 0.05, 0.25, 0.5, 0.75, 0.95, 0.999]

# Added to the diagonal of the normal-score covariance, so constant or duplicate columns don't make it singular.
_RIDGE = 0.001


@dataclass(frozen=True)
class Discriminant:
    """A fitted classifier. `features` holds the normal-score expressions, and `log_odds` is computed from them."""

    features: Mapping[str, Column]
    log_odds: Column

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str], label: Column) -> Discriminant:
        """Fit the boolean `label` on complete rows. If a class is empty, the odds come from class counts alone."""
        df = df.filter(is_complete(columns) & label.isNotNull())
        knots = df.agg(
            *(
                F.percentile_approx(column(name), _KNOT_QUANTILES, 2_000)
                for name in columns
            )
        ).first()
        features = {
            f"_score{i}": _normal_score(name, knots[i] or [])
            for i, name in enumerate(columns)
        }
        features_df = with_codegen_barrier(df).withColumns({**features, "_flag": label})
        class_models = Gaussian.fit_classes(
            features_df, list(features), column("_flag")
        )
        if len(class_models) < 2:
            n_false, n_true = (
                class_models[value].n if value in class_models else 0
                for value in (False, True)
            )
            return cls({}, F.lit(math.log((n_true + 1) / (n_false + 1))))
        negative, positive = _shrink_covariances(
            class_models[False], class_models[True]
        )
        det_ratio = np.linalg.det(negative.covariance) / np.linalg.det(
            positive.covariance
        )
        intercept = np.log(positive.n / negative.n) + np.log(det_ratio) / 2
        return cls(
            features,
            (negative.model_distance_sq() - positive.model_distance_sq()) / 2
            + float(intercept),
        )

    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the positive-class probability as `output_col`. It is not meaningful for rows with missing features."""
        features_df = with_codegen_barrier(
            with_codegen_barrier(df).withColumns(dict(self.features))
        )
        return features_df.withColumn(output_col, sigmoid(self.log_odds)).drop(
            *self.features
        )


def cross_fitted_scores(
    df: DataFrame, columns: Sequence[str], label: Column, key_col: str, output_col: str
) -> DataFrame:
    """Add the out-of-fold probability of `label` as `output_col`.

    Rows are split into two folds by the hash of `key_col`, and each fold is scored by the model trained on the
    other, so a model never scores a key it was trained on.
    """
    is_even = F.xxhash64(column(key_col)) % 2 == 0
    even_df = df.filter(is_even)
    odd_df = df.filter(~is_even)
    even_model, odd_model = run_concurrently(
        df.sparkSession,
        lambda: Discriminant.fit(even_df, columns, label),
        lambda: Discriminant.fit(odd_df, columns, label),
    )
    return odd_model.score(even_df, output_col).unionByName(
        even_model.score(odd_df, output_col)
    )


def _normal_score(name: str, knots: Sequence[float]) -> Column:
    """Map a column to normal scores by monotonic linear interpolation. Tied knots use their mean score."""
    scores = zip(knots, map(NormalDist().inv_cdf, _KNOT_QUANTILES))
    points = [
        (knot, fmean(score for _, score in tied))
        for knot, tied in groupby(scores, key=lambda point: point[0])
    ]
    terms = []
    for (low, low_score), (high, high_score) in pairwise(points):
        start, end, slope = map(
            number_literal, (low, high, (high_score - low_score) / (high - low))
        )
        terms.append(
            f"(least(greatest({quoted(name)}, {start}), {end}) - {start}) * {slope}"
        )
    return F.expr(" + ".join(terms) or number_literal(0))


def _shrink_covariances(first: Gaussian, second: Gaussian) -> list[Gaussian]:
    """Shrink both covariances toward the pooled covariance, pooling fully unless they differ significantly."""
    n_features = len(first.columns)
    n = first.n + second.n
    ridge = _RIDGE * np.eye(n_features)
    pooled = (first.n * first.covariance + second.n * second.covariance) / n
    relative_diff = np.linalg.solve(
        pooled + ridge, second.covariance - first.covariance
    )
    # Chi-squared with n_features * (n_features + 1) / 2 degrees of freedom if the covariances are equal.
    statistic = first.n * second.n / n * np.trace(relative_diff @ relative_diff) / 2
    shrinkage = (
        n_features * (n_features + 1) / max(statistic, n_features * (n_features + 1))
    )
    return [
        replace(
            fit,
            covariance=shrinkage * pooled + (1 - shrinkage) * fit.covariance + ridge,
        )
        for fit in (first, second)
    ]
