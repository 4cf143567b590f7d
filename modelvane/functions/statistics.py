"""Column expressions for probabilities and test statistics."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from modelvane.functions.values import ColumnOrName, clamp, column

# Probabilities are clamped to this range so that the logits of 0 and 1 stay finite.
LOGIT_RANGE = (0.0001, 0.9999)


def sigmoid(log_odds: ColumnOrName) -> Column:
    """Convert log-odds to a probability. Extreme values saturate at exactly 0 or 1."""
    return 1.0 / (1.0 + F.exp(-column(log_odds)))


def logit(probability: ColumnOrName) -> Column:
    """Convert a probability to log-odds. Values outside [0, 1] give null."""
    clamped = clamp(probability, *LOGIT_RANGE)
    return F.when(
        column(probability).between(0.0, 1.0), F.ln(clamped / (1.0 - clamped))
    )


def softplus(value: Column) -> Column:
    """Compute ln(1 + exp(value)) without overflow."""
    return F.greatest(value, F.lit(0.0)) + F.log1p(F.exp(-F.abs(value)))


def threshold_class(score: ColumnOrName, threshold: float = 0.5) -> Column:
    """Return class 1 for scores at or above the threshold, otherwise 0. A null score gives null."""
    return (column(score) >= threshold).cast("int")


def variance(value: Column) -> Column:
    """Compute the population variance. Constant input gives exactly 0, where `var_pop` can leave rounding error."""
    return F.when(F.min(value) == F.max(value), 0.0).otherwise(F.var_pop(value))


def sample_stddev(value: Column) -> Column:
    """Compute the sample standard deviation, or null for groups with fewer than two values."""
    return F.sqrt(F.try_divide(variance(value) * F.count(value), F.count(value) - 1))


def jensen_shannon_term(p: Column, q: Column) -> Column:
    """Compute one bucket's contribution to the base-2 Jensen-Shannon divergence (Lin 1991).

    `log1p` preserves precision when the proportions `p` and `q` are close, and equal proportions give exactly 0.
    """
    relative_diff = F.try_divide(p - q, p + q)
    p_term = F.coalesce(p * F.log1p(relative_diff), F.lit(0.0))
    q_term = F.coalesce(q * F.log1p(-relative_diff), F.lit(0.0))
    return (p_term + q_term) / (2 * math.log(2))


def chi_squared_pvalue(
    statistic: ColumnOrName, dof: ColumnOrName, min_pvalue: float = 1e-12
) -> Column:
    """Return the chi-squared upper-tail probability: 1 if `dof` is 0, and 0 if it falls below `min_pvalue`.

    The incomplete gamma function comes from Commons Math, which ships with Spark.
    """
    statistic, dof = column(statistic), column(dof)
    gamma_class = F.lit("org.apache.commons.math3.special.Gamma")
    pvalue = F.reflect(
        gamma_class, F.lit("regularizedGammaQ"), dof / 2.0, statistic / 2.0
    ).cast("double")
    return (
        F.when(statistic.isNull(), None)
        .when(dof == 0, 1.0)
        .when(pvalue < min_pvalue, 0.0)
        .otherwise(pvalue)
    )
