"""Per-group isotonic regression of outcome on score (Zadrozny and Elkan 2002).

The pool adjacent violators algorithm (PAVA) gives the same result for any merge order. Score ranges
are therefore pooled in parallel first, and only the remaining pools are merged per group.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from modelvane.functions.values import column, named_struct
from modelvane.operators.groups import apply_per_group, max_group_size
from modelvane.operators.ordered import asof_merge
from modelvane.operators.scores import label_counts
from modelvane.session import materialize

# Maximum number of pools per group to merge in a single task.
MAX_TASK_POOLS = 50_000

_POOL_SCHEMA = {"low": "double", "high": "double", "positives": "bigint", "n": "bigint"}


def fit_pools(
    df: DataFrame,
    keys: Sequence[str],
    score: str,
    label: str,
    max_task_rows: int = MAX_TASK_POOLS,
) -> DataFrame:
    """Return the least-squares isotonic fit as score ranges (`low`, `high`) with increasing `positives` / `n`."""
    pools_df = label_counts(df, keys, score, label, column(score).alias("low"))
    pools_df = materialize(
        pools_df.selectExpr(
            *keys, "low", "low AS high", "positives", "positives + negatives AS n"
        )
    )

    def pool_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            groups = groupby(
                batch.itertuples(index=False, name=None), lambda row: row[: len(keys)]
            )
            merged = [
                (*key, *pool)
                for key, group in groups
                for pool in _pool_adjacent_violators(row[len(keys) :] for row in group)
            ]
            yield pd.DataFrame(merged, columns=batch.columns)

    def pool_group(group: pd.DataFrame) -> list[tuple]:
        return _pool_adjacent_violators(
            group.sort_values("low")[list(_POOL_SCHEMA)].itertuples(
                index=False, name=None
            )
        )

    # Strictly increasing rates are distinct fractions, so n rows reduce to at most about n^(2/3) pools.
    prev_size = math.inf
    while max_task_rows < (size := max_group_size(pools_df, keys)) < prev_size:
        sorted_df = pools_df.repartitionByRange(*keys, "low").sortWithinPartitions(
            *keys, "low"
        )
        pools_df = materialize(sorted_df.mapInPandas(pool_partition, pools_df.schema))
        prev_size = size
    return apply_per_group(
        pools_df,
        keys,
        pool_group,
        ", ".join(f"{name} {dtype}" for name, dtype in _POOL_SCHEMA.items()),
    )


def with_fitted_rate(
    df: DataFrame, pools_df: DataFrame, keys: Sequence[str], score: str, output_col: str
) -> DataFrame:
    """Add a column with the fitted rate for each row's score.

    The rate is interpolated linearly between pools, clamped outside the fitted range, and null for
    groups with no pools.
    """
    window = Window.partitionBy(*keys).orderBy("low")
    rate = column("positives") / column("n")
    start = F.when(F.lag("low").over(window).isNull(), 0.0).otherwise(column("low"))
    slope = (F.lead(rate).over(window) - rate) / (
        F.lead("low").over(window) - column("high")
    )
    spans_df = pools_df.withColumns(
        {"start": start, "rise": F.coalesce(slope, F.lit(0.0))}
    )
    plateau = named_struct(since=F.nullif("start", "high"), rate=rate, rise=F.lit(0.0))
    ramp = named_struct(since="high", rate=rate, rise="rise")
    segments_df = materialize(
        spans_df.select(*keys, F.inline(F.array(plateau, ramp))).where(
            "since IS NOT NULL"
        )
    )
    segment = column("step")
    fitted = segment.rate + segment.rise * (column(score) - segment[score])
    return (
        asof_merge(df, segments_df.withColumnRenamed("since", score), keys, score)
        .withColumn(output_col, fitted)
        .drop("step")
    )


def _pool_adjacent_violators(pools: Iterable[tuple]) -> list[tuple]:
    """Merge adjacent sorted pools until rates are strictly increasing. Rates are compared as exact fractions."""
    merged: list[tuple] = []
    for low, high, positives, n in pools:
        while merged and merged[-1][2] * n >= positives * merged[-1][3]:
            low, _, prev_positives, prev_n = merged.pop()
            positives = positives + prev_positives
            n = n + prev_n
        merged.append((low, high, positives, n))
    return merged
