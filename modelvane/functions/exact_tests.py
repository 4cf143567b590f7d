"""Fisher's exact test, valid for any sample size. It runs on aggregated counts, never on raw rows."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Beyond this many standard deviations from the mean, a count's probability underflows to 0 as a double.
_MAX_STDDEVS = 40

# Relative tolerance for treating probabilities as tied, to allow for floating-point error.
_TIE_TOLERANCE = 1e-7


def fisher_pvalue(
    successes_a: Column, n_a: Column, successes_b: Column, n_b: Column
) -> Column:
    """Return the two-sided p-value for the null hypothesis that two samples have the same success rate."""

    @F.pandas_udf("double")
    def pvalues(tables: pd.DataFrame) -> pd.Series:
        return pd.Series(
            [
                _two_sided_pvalue(*map(int, table))
                for table in tables.itertuples(index=False)
            ],
            dtype=float,
        )

    counts = enumerate([successes_a, n_a, successes_b, n_b])
    return pvalues(
        F.struct(*(F.coalesce(count, F.lit(0)).alias(str(i)) for i, count in counts))
    )


def _two_sided_pvalue(successes_a: int, n_a: int, successes_b: int, n_b: int) -> float:
    """Sum the probabilities of all contingency tables with these margins that are no more likely than this one."""
    total = n_a + n_b
    successes = successes_a + successes_b
    if not (n_a and n_b):
        return 1.0
    mean = n_a * successes / total
    half_width = _MAX_STDDEVS * (
        math.sqrt(mean * (1 - successes / total) * n_b / total) + _MAX_STDDEVS
    )
    low = max(0, successes - n_b, int(mean - half_width))
    high = min(n_a, successes, int(mean + half_width))
    if not low <= successes_a <= high:
        return 0.0
    counts = np.arange(low, high, dtype=float)
    ratios = (
        (n_a - counts)
        * (successes - counts)
        / ((counts + 1) * (n_b - successes + counts + 1))
    )
    log_weights = np.append(0, np.cumsum(np.log(ratios)))
    weights = np.exp(log_weights - log_weights.max())
    return (
        weights[log_weights <= log_weights[successes_a - low] + _TIE_TOLERANCE].sum()
        / weights.sum()
    )
