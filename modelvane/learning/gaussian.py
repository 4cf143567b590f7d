"""Mean and covariance estimation for a small set of columns, and closed-form models derived from it.

A single aggregation produces a matrix whose size depends only on the number of columns. Fitted
coefficients are embedded in the query plan as literals, so applying a model is just a projection.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelvane.functions.values import is_complete, null, number_literal, quoted, total

# A stddev-to-mean ratio or correlation matrix eigenvalue below this threshold is treated as rounding error.
_EPSILON = 1e-12


@dataclass(frozen=True)
class Gaussian:
    """The mean and population covariance of `columns` over `n` complete rows."""

    columns: Sequence[str]
    n: int
    mean: np.ndarray
    covariance: np.ndarray

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> Gaussian:
        empty_fit = cls(
            columns, 0, np.zeros(len(columns)), np.zeros((len(columns), len(columns)))
        )
        return cls.fit_classes(
            df.filter(is_complete(columns)), columns, F.lit(True)
        ).get(True, empty_fit)

    @classmethod
    def fit_classes(
        cls, df: DataFrame, columns: Sequence[str], flag: Column
    ) -> dict[bool, Gaussian]:
        """Fit one Gaussian per distinct value of `flag`. The input must contain only complete rows."""
        names = [quoted(name) for name in columns]
        upper = np.triu_indices(len(columns))
        means_sql = ", ".join(f"avg({name})" for name in names)
        covariances_sql = ", ".join(
            f"var_pop({names[i]})" if i == j else f"covar_pop({names[i]}, {names[j]})"
            for i, j in zip(*upper)
        )
        moments = (
            F.count("*"),
            F.expr(f"array({means_sql})"),
            F.expr(f"array({covariances_sql})"),
        )
        class_stats_df = df.groupBy(flag.cast("boolean")).agg(*moments)
        fits = {}
        for label, n, mean, entries in class_stats_df.collect():
            covariance = np.zeros((len(columns), len(columns)))
            covariance[upper] = covariance.T[upper] = entries
            fits[label] = cls(columns, n, np.array(mean, float), covariance)
        return fits

    @property
    def stddev(self) -> np.ndarray:
        """The standard deviation of each column; exactly 0 for a constant column."""
        std = np.sqrt(np.diag(self.covariance))
        return np.where(std > _EPSILON * np.abs(self.mean), std, 0.0)

    @property
    def correlation(self) -> np.ndarray:
        return self.covariance / np.outer(self.stddev, self.stddev)

    @property
    def is_singular(self) -> bool:
        """Whether any column is constant or collinear. Uses the correlation matrix to be scale-invariant."""
        if self.n <= len(self.columns) or not (
            np.isfinite(self.covariance).all() and self.stddev.all()
        ):
            return True
        return np.linalg.eigvalsh(self.correlation)[0] < _EPSILON

    def centred(self, weights: Sequence[float]) -> Column:
        """Return the weighted sum of the mean-centred columns."""
        terms = [
            f"({quoted(name)} - {number_literal(mean)}) * {number_literal(weight)}"
            for name, mean, weight in zip(self.columns, self.mean, weights)
            if weight
        ]
        return F.expr(" + ".join(terms) or number_literal(0))

    def standardized(self) -> dict[str, Column]:
        """Return a z-score expression for each column. A constant column maps to 0."""
        scales = np.diag([1 / std if std else 0.0 for std in self.stddev])
        return {
            name: self.centred(weights) for name, weights in zip(self.columns, scales)
        }

    def distance_sq(self) -> Column:
        """Return the squared Mahalanobis distance using the sample covariance.

        The result is null if the covariance is singular or the row is incomplete.
        """
        if self.is_singular:
            return null()
        return self.model_distance_sq() * ((self.n - 1) / self.n)

    def model_distance_sq(self) -> Column:
        """Return the squared Mahalanobis distance using the stored covariance, which must be non-singular."""
        whitening = (
            np.tril(np.linalg.inv(np.linalg.cholesky(self.correlation))) / self.stddev
        )
        distance = total(self.centred(weights) ** 2 for weights in whitening)
        # NaN can only come from overflow on an extreme outlier, so treat it as an infinite distance.
        return F.when(is_complete(self.columns), F.nanvl(distance, F.lit(math.inf)))


def least_squares(df: DataFrame, target: str, predictors: Sequence[str]) -> Column:
    """Fit ordinary least squares on the complete rows and return an expression that predicts `target`.

    The prediction is null for rows with a missing predictor, and for all rows if the fit is not unique.
    """
    joint = Gaussian.fit(df, [*predictors, target])
    marginal = Gaussian(
        predictors, joint.n, joint.mean[:-1], joint.covariance[:-1, :-1]
    )
    if marginal.is_singular:
        return null()
    slopes = (
        np.linalg.solve(
            marginal.correlation, joint.covariance[:-1, -1] / marginal.stddev
        )
        / marginal.stddev
    )
    return F.when(
        is_complete(predictors), marginal.centred(slopes) + float(joint.mean[-1])
    )
