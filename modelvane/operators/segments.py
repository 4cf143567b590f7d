"""Segment analysis: find underperforming slices and measure the effect of traffic mix on accuracy."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelvane.functions.values import column, named, total
from modelvane.operators.groups import (
    MAX_TASK_ROWS,
    SLICE_KEYS,
    Slices,
    apply_per_group,
    max_group_size,
    sums,
)
from modelvane.operators.joins import join_on, lookup_join
from modelvane.session import materialize


def mix_and_rate_effects(
    df: DataFrame, slices: Slices, is_after: Column, is_correct: Column
) -> DataFrame:
    """Decompose the change in accuracy between two periods by slice (Kitagawa 1955).

    `mix_effect` comes from the change in a slice's share of rows, `rate_effect` from the change in its
    accuracy. Per slice key they sum to the total change. Returns no rows if either period is empty.
    """
    periods = {"before": ~is_after, "after": is_after}
    counts = {f"n_{name}": F.count_if(in_period) for name, in_period in periods.items()}
    counts |= {
        f"correct_{name}": F.count_if(in_period & is_correct)
        for name, in_period in periods.items()
    }
    totals = materialize(
        slices.totals(
            df.where(is_after.isNotNull() & is_correct.isNotNull()), [], counts
        )
    )
    overall = totals.where("slice_key IS NULL")
    share = {
        name: F.try_divide(f"n_{name}", overall.select(f"n_{name}").scalar())
        for name in periods
    }
    accuracy_before, accuracy_after = (
        F.try_divide(f"correct_{name}", f"n_{name}") for name in periods
    )
    return (
        totals.where("slice_key IS NOT NULL")
        .select(
            *SLICE_KEYS,
            "n_before",
            "n_after",
            accuracy_before.alias("accuracy_before"),
            accuracy_after.alias("accuracy_after"),
            (
                (share["after"] - share["before"])
                * F.coalesce(accuracy_before, accuracy_after)
            ).alias("mix_effect"),
            F.coalesce(
                share["after"] * (accuracy_after - accuracy_before), F.lit(0.0)
            ).alias("rate_effect"),
        )
        .where("mix_effect IS NOT NULL")
    )


def find_weak_slices(
    df: DataFrame,
    keys: Sequence[str],
    attributes: Mapping[str, Column],
    is_correct: Column,
    max_conditions: int = 3,
    min_rows: int = 20,
    min_share: float = 0.005,
    lift: float = 1.5,
) -> DataFrame:
    """Find the most general combinations of attribute values whose error rate exceeds `lift` times the group's.

    Unconstrained attributes are null in the output; a null input attribute matches no condition. Rows are
    counted once per full combination, and those counts are rolled up into coarser slices. `mask` is a
    bitmask of the attributes that a slice constrains.
    """
    bits = {name: 1 << position for position, name in enumerate(attributes)}
    masks = F.lit(
        [mask for mask in range(1 << len(bits)) if mask.bit_count() <= max_conditions]
    )
    non_null_mask = total(
        column(name).isNotNull().cast("int") * bit for name, bit in bits.items()
    )
    masked_cols = {
        name: F.when(F.expr(f"mask & {bit} > 0"), column(name))
        for name, bit in bits.items()
    }

    def explode_subsets(slices: DataFrame) -> DataFrame:
        """Expand each slice to one row per subset of its conditions, up to `max_conditions` in size."""
        subsets = (
            slices.withColumn("fixed", non_null_mask)
            .withColumn("mask", F.explode(masks))
            .where("mask & fixed = mask")
        )
        return subsets.withColumns(masked_cols)

    cells = (
        df.where(is_correct.isNotNull())
        .groupBy(*keys, *named(attributes))
        .agg(F.count("*").alias("n"), F.count_if(~is_correct).alias("errors"))
    )
    slices = materialize(
        explode_subsets(cells)
        .groupBy(*keys, *bits)
        .agg(*sums("n", "errors"))
        .where(f"n >= {min_rows}")
    )
    overall = slices.where(non_null_mask == 0).selectExpr(
        *keys, "n AS all_n", "errors AS all_errors"
    )
    # Decimal arithmetic compares the rates as exact fractions, without overflow.
    weak_slices = join_on(slices.where(non_null_mask > 0), overall, keys).where(
        f"n >= {min_share}BD * all_n AND 1BD * errors * all_n > {lift}BD * all_errors * n"
    )
    parents = explode_subsets(weak_slices.withColumn("slice", F.struct(*bits))).where(
        "mask != fixed"
    )
    redundant_slices = join_on(
        parents, weak_slices.select(*keys, *bits), [*keys, *bits], "left_semi"
    ).select(*keys, "slice.*")
    return join_on(
        weak_slices, redundant_slices, [*keys, *bits], "left_anti"
    ).selectExpr(
        *keys,
        *bits,
        "n",
        "errors",
        "errors / n AS error_rate",
        "all_errors / all_n AS overall_error_rate",
    )


def raked_accuracy(
    df: DataFrame,
    baseline: DataFrame,
    keys: Sequence[str],
    margins: Sequence[str],
    is_correct: Column,
    num_iterations: int = 20,
    max_task_rows: int = MAX_TASK_ROWS,
) -> DataFrame:
    """Compute each group's accuracy, unweighted and raked to the baseline's marginals (Deming and Stephan 1940).

    Each iteration scales the weights to the baseline distribution of each column in `margins` in turn. Rows with
    a value absent from the baseline are excluded. Rows that match on all margins share a weight, so only their
    counts are raked: in one task per group, or by aggregation if any group has more than `max_task_rows` cells.
    """
    cells = (
        df.where(is_correct.isNotNull())
        .groupBy(*keys, *margins)
        .agg(F.count("*").alias("n"), F.count_if(is_correct).alias("correct"))
    )
    # Unnormalized counts work as targets because their scale cancels in every result.
    for margin in margins:
        cells = join_on(
            cells,
            baseline.groupBy(margin).agg(F.count("*").alias(f"{margin}_target")),
            [margin],
        )
    cells = materialize(cells)
    rake_fn = (
        _rake_in_tasks
        if max_group_size(cells, keys) <= max_task_rows
        else _rake_by_aggregation
    )
    return rake_fn(cells, keys, list(margins) * num_iterations)


def _rake_in_tasks(
    cells: DataFrame, keys: Sequence[str], steps: Sequence[str]
) -> DataFrame:
    def rake_group(group: pd.DataFrame) -> list[tuple]:
        n = group["n"].to_numpy()
        n_correct = group["correct"].to_numpy()
        weight = np.ones(len(group))
        codes = {
            margin: pd.factorize(group[margin], use_na_sentinel=False)[0]
            for margin in set(steps)
        }
        for margin in steps:
            weight *= (
                group[f"{margin}_target"].to_numpy()
                / np.bincount(codes[margin], weight * n)[codes[margin]]
            )
        effective_n = min((weight @ n) ** 2 / (weight**2 @ n), n.sum())
        return [
            (
                n.sum(),
                n_correct.sum() / n.sum(),
                (weight @ n_correct) / (weight @ n),
                effective_n,
            )
        ]

    # Cast to binary to keep values exact: pandas rounds large integers in columns with nulls and truncates text at NUL.
    binary_cells = cells.withColumns(
        {margin: column(margin).cast("string").cast("binary") for margin in set(steps)}
    )
    result_schema = (
        "n bigint, accuracy double, weighted_accuracy double, effective_n double"
    )
    return apply_per_group(binary_cells, keys, rake_group, result_schema)


def _rake_by_aggregation(
    cells: DataFrame, keys: Sequence[str], steps: Sequence[str]
) -> DataFrame:
    n, weight = column("n"), column("weight")
    cells = cells.withColumn("weight", F.lit(1.0))
    for margin in steps:
        marginals = cells.groupBy(*keys, margin).agg(F.sum(weight * n).alias("reached"))
        scaled_weight = weight * column(f"{margin}_target") / column("reached")
        cells = materialize(
            lookup_join(cells, marginals, [*keys, margin])
            .withColumn("weight", scaled_weight)
            .drop("reached")
        )
    return cells.groupBy(*keys).agg(
        F.sum(n).alias("n"),
        (F.sum("correct") / F.sum(n)).alias("accuracy"),
        (F.sum(weight * column("correct")) / F.sum(weight * n)).alias(
            "weighted_accuracy"
        ),
        F.least(F.sum(weight * n) ** 2 / F.sum(weight * weight * n), F.sum(n)).alias(
            "effective_n"
        ),
    )
