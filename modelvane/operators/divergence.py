"""Drift between bucketed distributions: Jensen-Shannon distance and Pearson's chi-squared test.

The input is bucket counts (`value`, `n`), never raw rows. The null bucket counts missing values: it
marks a group as non-empty but is excluded from its distribution. Every comparison returns

    n_current, n_compared           number of non-missing values on each side
    js_distance                     square root of the base-2 divergence, from 0 to 1
    chi_sq_statistic, chi_sq_dof    uncorrected homogeneity test over the buckets seen on either side
    mode_counts                     `current` and `compared` counts of the most frequent current bucket

for groups that have rows on both sides. The metrics are null if either side has only missing values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from modelvane.functions.statistics import jensen_shannon_term
from modelvane.functions.values import column, named_struct
from modelvane.operators.joins import join_on


def pair_with_earlier(
    counts: DataFrame, keys: Sequence[str], period_col: str, *later_periods: Column
) -> DataFrame:
    """Pair each bucket's `current` count with its `compared` count from earlier periods.

    `period_col` is one of `keys`, and `later_periods` are the periods compared against a row's period. Exploding
    the counts into those periods avoids an outer join, keeps buckets seen on only one side, and never spans a gap.
    """
    exploded_df = counts.select(
        "*",
        F.posexplode(F.array(column(period_col), *later_periods)).alias(
            "_lag", "_target"
        ),
    )
    is_current, n = column("_lag") == 0, column("n")
    return (
        exploded_df.withColumn(period_col, column("_target"))
        .groupBy(*keys, "value")
        .agg(
            F.sum(F.when(is_current, n).otherwise(0)).alias("current"),
            F.sum(F.when(is_current, 0).otherwise(n)).alias("compared"),
        )
    )


def pair_with_previous_days(
    counts: DataFrame, keys: Sequence[str], lookback_days: int = 1
) -> DataFrame:
    """Pair the counts of each `day` with the combined counts of the previous `lookback_days` calendar days."""
    return pair_with_earlier(
        counts,
        keys,
        "day",
        *(F.date_add("day", lag) for lag in range(1, lookback_days + 1)),
    )


def compare_pairs(
    pairs: DataFrame, keys: Sequence[str], name_top_bucket: bool = False
) -> DataFrame:
    """Measure the drift of paired counts per group.

    `name_top_bucket` adds `top_bucket`, `share_before` and `share_now` for the bucket whose share increased
    most. Increases are rounded to 9 decimals, and ties are broken lexicographically.
    """
    extra_aggs = [F.min("value").alias("value")] if name_top_bucket else []
    window = Window.partitionBy(*keys)
    is_present = column("is_present")
    compared = column("compared")
    totals = {
        "n_current": _group_total("current", keys),
        "n_compared": _group_total("compared", keys),
        "k_compared": F.expr("sum(if(compared > 0, buckets, 0))").over(window),
        "has_rows": (F.max("current").over(window) > 0)
        & (F.max(compared).over(window) > 0),
    }
    pair_freqs = (
        _tally_count_pairs(pairs, keys, *extra_aggs)
        .withColumns(totals)
        .filter("has_rows")
    )
    if not name_top_bucket:
        return _measure_drift(pair_freqs, keys)
    current_share = F.try_divide("current", "n_current")
    compared_share = F.try_divide(compared, "n_compared")
    candidate = named_struct(
        fall=F.round(compared_share - current_share, 9),
        top_bucket="value",
        share_before=compared_share,
        share_now=current_share,
    )
    drift_df = _measure_drift(
        pair_freqs, keys, F.min(F.when(is_present, candidate)).alias("top")
    )
    return drift_df.select("*", "top.*").drop("top", "fall")


def compare_with_baseline(
    counts: DataFrame,
    baseline: DataFrame,
    keys: Sequence[str],
    join_keys: Sequence[str],
) -> DataFrame:
    """Measure each group's drift from the baseline counts, joined on `join_keys` (a subset of `keys`).

    The baseline is not replicated per group. Baseline-only buckets are accounted for through its totals.
    """
    pairs = join_on(
        counts.withColumnRenamed("n", "current"),
        baseline.select(*join_keys, "value", column("n").alias("compared")),
        [*join_keys, "value"],
        "left",
    ).fillna({"compared": 0})
    pair_freqs = join_on(
        _tally_count_pairs(pairs, keys),
        _reference_totals(baseline, join_keys),
        join_keys,
    )
    return _measure_drift(
        pair_freqs.withColumn("n_current", _group_total("current", keys)), keys
    )


def compare_members(
    counts: DataFrame,
    keys: Sequence[str],
    member_col: str,
    left_col: str,
    right_col: str,
) -> DataFrame:
    """Measure pairwise drift between `member_col` values, output as `left_col` and `right_col` in lexicographic order.

    The result has one row per pair, so use this only for low-cardinality columns such as model version.
    """
    left = counts.select(
        *keys, column(member_col).alias(left_col), "value", column("n").alias("current")
    )
    right = counts.select(*keys, column(member_col).alias(right_col), "value", "n")
    member_pairs = join_on(
        left, _reference_totals(right, [*keys, right_col]), keys
    ).filter(column(left_col) < column(right_col))
    pairs = join_on(
        member_pairs,
        right.withColumnRenamed("n", "compared"),
        [*keys, right_col, "value"],
        "left",
    )
    pair_keys = [left_col, right_col, *keys]
    pair_freqs = _tally_count_pairs(
        pairs.fillna({"compared": 0}), [*pair_keys, "n_compared", "k_compared"]
    )
    return _measure_drift(
        pair_freqs.withColumn("n_current", _group_total("current", pair_keys)),
        pair_keys,
    )


def _reference_totals(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    non_null_count = F.when(F.isnotnull("value"), column("n")).otherwise(0)
    return counts.groupBy(*keys).agg(
        F.sum(non_null_count).alias("n_compared"), F.count("value").alias("k_compared")
    )


def _tally_count_pairs(
    pairs: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Aggregate buckets with the same pair of counts into one row, since they contribute equally to every metric.

    Even a column with billions of categories has few distinct count pairs, so after this step each
    group is small enough for a window function.
    """
    grouped = pairs.groupBy(
        *keys, F.isnotnull("value").alias("is_present"), "current", "compared"
    )
    return grouped.agg(F.count("value").alias("buckets"), *extra_aggs)


def _group_total(count_col: str, keys: Sequence[str]) -> Column:
    return F.expr(f"sum({count_col} * buckets)").over(Window.partitionBy(*keys))


def _measure_drift(
    pair_freqs: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Compute drift metrics from count-pair frequencies, both sides' totals and the compared side's bucket count.

    The input may omit buckets found only on the compared side: their terms are linear in their
    counts, so their contribution is derived from their total.
    """
    current, compared, n_current, n_compared = map(
        column, ("current", "compared", "n_current", "n_compared")
    )
    weight = column("buckets")
    p = F.try_divide(current, n_current)
    q = F.try_divide(compared, n_compared)
    omitted_share = F.try_divide(n_compared - F.sum(weight * compared), n_compared)
    divergence = F.sum(weight * jensen_shannon_term(p, q)) + omitted_share / 2
    deviations = F.sum(weight * (p - q) * (p - q) / (current + compared))
    new_buckets = F.sum(F.when(compared == 0, weight).otherwise(0))
    non_null_count = F.when(column("is_present"), current)
    # q / 2 is always less than 1, so it only breaks ties between equal counts.
    mode_counts = named_struct(
        current=F.max(non_null_count),
        compared=F.max_by(compared, non_null_count - q / 2),
    )
    metrics = {
        "js_distance": F.sqrt(F.least(F.greatest(divergence, F.lit(0.0)), F.lit(1.0))),
        "chi_sq_statistic": (deviations * n_compared + omitted_share) * n_current,
        "chi_sq_dof": (F.max("k_compared") + new_buckets - 1).cast("int"),
        "mode_counts": mode_counts,
    }
    has_values = (n_current > 0) & (n_compared > 0)
    grouped = pair_freqs.groupBy(*keys, "n_current", "n_compared")
    return grouped.agg(
        *(F.when(has_values, metric).alias(name) for name, metric in metrics.items()),
        *extra_aggs,
    )
