"""Drift metrics for continuous columns, with bin counts stored as one array per group.

Each column has a small, fixed number of bins, so a group is shuffled as a single row and two groups can be
compared within a row. Comparisons return `n_current`, `n_compared` and `js_distance`, like those in
`divergence`, which handle categorical columns of any cardinality.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from modelvane.functions.statistics import jensen_shannon_term
from modelvane.functions.values import clamp, column, literal_at
from modelvane.operators.histograms import BinSpec
from modelvane.operators.joins import join_on


def bin_counts(
    df: DataFrame, keys: Sequence[str], bin_specs: Mapping[str, BinSpec]
) -> DataFrame:
    """Count non-missing values per bin, returning one `bins` array per group and `column_name`."""
    n_bins = max(spec.bins for spec in bin_specs.values())
    exploded_bins = F.posexplode(
        F.array(*(spec.bin(name) for name, spec in bin_specs.items()))
    ).alias("_column", "_bin")
    counts = (
        df.select(*keys, exploded_bins)
        .groupBy(*keys, "_column")
        .agg(_aggregate_per_bin("count_if(_bin = {})", n_bins))
    )
    return counts.select(
        *keys, literal_at(list(bin_specs), "_column").alias("column_name"), "bins"
    )


def sum_bin_counts(counts: DataFrame, keys: Sequence[str], n_bins: int) -> DataFrame:
    """Sum the `bins` arrays, each of length `n_bins`, element-wise per group."""
    return counts.groupBy(*keys).agg(_aggregate_per_bin("sum(bins[{}])", n_bins))


def compare_with_earlier(
    counts: DataFrame, keys: Sequence[str], period_col: str, next_period: Column
) -> DataFrame:
    """Measure each group's drift from the immediately preceding period. `next_period` gives a row's next period."""
    window = Window.partitionBy(*(key for key in keys if key != period_col)).orderBy(
        period_col
    )
    lagged = {
        "compared": F.lag("bins").over(window),
        "is_adjacent": F.lag(next_period).over(window) == column(period_col),
    }
    return _measure_drift(counts.withColumns(lagged).filter("is_adjacent"), keys)


def compare_with_baseline(
    counts: DataFrame,
    baseline: DataFrame,
    keys: Sequence[str],
    join_keys: Sequence[str],
) -> DataFrame:
    """Measure each group's drift from the baseline, joined on `join_keys` (a subset of `keys`)."""
    return _measure_drift(
        join_on(
            counts,
            baseline.select(*join_keys, column("bins").alias("compared")),
            join_keys,
        ),
        keys,
    )


def _aggregate_per_bin(agg_template: str, n_bins: int) -> Column:
    return F.expr(
        f"array({', '.join(map(agg_template.format, range(n_bins)))}) AS bins"
    )


def _measure_drift(pairs: DataFrame, keys: Sequence[str]) -> DataFrame:
    def js_term(current: Column, compared: Column) -> Column:
        return jensen_shannon_term(
            current / column("n_current"), compared / column("n_compared")
        )

    array_cols = {"n_current": "bins", "n_compared": "compared"}
    totals = {
        name: F.expr(f"aggregate({array_col}, 0L, (so_far, n) -> so_far + n)")
        for name, array_col in array_cols.items()
    }
    divergence = F.aggregate(
        F.zip_with("bins", "compared", js_term), F.lit(0.0), lambda acc, x: acc + x
    )
    distance = F.when(
        F.expr("n_current > 0 AND n_compared > 0"), F.sqrt(clamp(divergence, 0, 1))
    )
    return pairs.withColumns(totals).select(
        *keys, *totals, distance.alias("js_distance")
    )
