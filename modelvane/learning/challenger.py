"""Logistic regression that can score any row, including rows with missing features or unseen categories."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelvane.functions.statistics import sigmoid
from modelvane.functions.values import (
    clamp,
    column,
    finite,
    linear_combination,
    named,
    null,
)
from modelvane.operators.groups import value_counts
from modelvane.operators.joins import TASK_COL, Lookup
from modelvane.session import materialize, truncate_plan, run_concurrently

# Pseudo-count used to shrink each category's positive rate toward the overall rate.
_PRIOR_ROWS = 200

# L2 penalty weight, in rows. Keeps the coefficients finite if a feature perfectly separates the labels.
_REG_PARAM = 0.1

# Approximate maximum number of training rows per task. Each task retains its rows and rereads them every iteration.
ROWS_PER_TASK = 500_000


def train_and_score(
    train_df: DataFrame,
    rows: DataFrame,
    numeric_cols: Sequence[str],
    categories: Sequence[str],
    label: str,
    name: str,
) -> DataFrame:
    """Train on the 0/1 `label` in `train_df` and add the predicted probability to `rows` as `name`.

    The probability is null if either class is absent. Categorical columns are target-encoded, so they can have
    any cardinality.
    """
    train_df = train_df.filter(column(label).isin(0, 1))
    percentiles = [
        F.percentile_approx(finite(col), [0.002, 0.5, 0.998], 1_000)
        for col in numeric_cols
    ]
    (size, n_positive, *quantiles), encodings = run_concurrently(
        rows.sparkSession,
        train_df.agg(F.count("*"), F.count_if(column(label) == 1), *percentiles).first,
        lambda: _fit_target_encodings(train_df, categories, label),
    )
    if n_positive in (0, size):
        return rows.withColumn(name, null())
    scaled = [
        _robust_scale(col, *qs)
        for col, qs in zip(numeric_cols, quantiles)
        if qs and qs[0] < qs[-1]
    ]
    missing_flags = [finite(col).isNull().cast("double") for col in numeric_cols]
    for lookup in encodings.values():
        train_df, rows = lookup.join(train_df), lookup.join(rows)
    encoded = [F.coalesce(offset_col, F.lit(0.0)) for offset_col in encodings]
    features = {
        f"_feature{i}": value
        for i, value in enumerate([*scaled, *missing_flags, *encoded])
    }
    features_df = _partition_by_row_count(
        train_df.select(*named(features), column(label)), size
    )
    vectors_df = features_df.select(
        array_to_vector(F.array(*features)).alias("_features"), column(label)
    )
    model = LogisticRegression(
        featuresCol="_features", labelCol=label, regParam=_REG_PARAM / size, tol=1e-4
    ).fit(vectors_df)
    log_odds = linear_combination(
        dict(zip(features, model.coefficients.toArray())), model.intercept
    )
    return (
        rows.withColumns(features)
        .withColumn(name, sigmoid(log_odds))
        .drop(*features, *encodings)
    )


def _partition_by_row_count(df: DataFrame, size: int) -> DataFrame:
    """Repartition `df` based on its row count, `size`, rather than the compressed size of its input files."""
    if size <= ROWS_PER_TASK:
        return df
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_partitions = n_cores * math.ceil(size / ROWS_PER_TASK / n_cores)
    # The input partition id spreads out duplicate rows. Unlike round-robin, hashing is deterministic without a sort.
    row_hash = F.xxhash64(F.spark_partition_id(), *map(column, df.columns))
    assigned_df = df.withColumn(
        TASK_COL, F.pmod(row_hash, F.lit(n_partitions)).cast("int")
    )
    return truncate_plan(
        assigned_df.repartitionById(n_partitions, TASK_COL).drop(TASK_COL)
    )


def _robust_scale(col: str, low: float, median: float, high: float) -> Column:
    """Clamp to [low, high], subtract the median and divide by the range. Missing values are imputed as the median."""
    return F.coalesce(
        (clamp(finite(col), low, high) - median) / (high - low), F.lit(0.0)
    )


def _fit_target_encodings(
    train_df: DataFrame, categories: Sequence[str], label: str
) -> dict[str, Lookup]:
    """Build lookup tables of each category's offset from the overall positive rate, keyed by offset column name.

    Columns whose rates do not differ significantly are skipped, so the model does not overfit to their noise.
    """
    if not categories:
        return {}
    values = {name: column(name).cast("string") for name in categories}
    counts_df = materialize(
        value_counts(train_df, [], values, F.sum(column(label)).alias("positives"))
    )
    encodings = {}
    base_rate = (
        counts_df.agg(F.try_divide(F.sum("positives"), F.sum("n"))).first()[0] or 0.0
    )
    residual = F.col("positives") - base_rate * F.col("n")
    for i, name in enumerate(categories):
        levels_df = counts_df.filter(F.col("column_name") == name)
        offset_col = f"_offset{i}"
        n_levels, sum_squares = levels_df.agg(
            F.count("*"), F.sum(residual**2 / F.col("n"))
        ).first()
        # Under the null hypothesis, the sum of squares is the label variance times a chi-squared variable.
        if n_levels and sum_squares > base_rate * (1 - base_rate) * (
            n_levels + 3 * math.sqrt(2 * n_levels)
        ):
            value = F.col("value").cast(train_df.schema[name].dataType).alias(name)
            encodings[offset_col] = Lookup(
                levels_df.select(
                    value, (residual / (F.col("n") + _PRIOR_ROWS)).alias(offset_col)
                ),
                [name],
            )
    return encodings
