"""Population stability index (PSI), binned by the exact deciles of a baseline."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelvane.functions.values import column, finite
from modelvane.operators.groups import aggregate_per_column
from modelvane.operators.joins import join_on
from modelvane.operators.quantiles import percentiles

# Lower bound on bin proportions, so that an empty bin contributes a large but finite term.
MIN_BIN_SHARE = 0.0001


def quantile_edges(
    df: DataFrame, columns: Sequence[str], num_bins: int = 10
) -> dict[str, list[float]]:
    """Return the inclusive upper edges of equal-frequency bins for each column.

    Duplicate edges are dropped, and the last bin has no upper bound.
    """
    probabilities = {f"edge{i}": i / num_bins for i in range(1, num_bins)}
    edges = {name: [] for name in columns}
    for row in percentiles(df, [], columns, probabilities, interpolate=False).collect():
        edges[row.column_name] = sorted({row[name] for name in probabilities})
    return edges


def stability_index(
    df: DataFrame, baseline: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute `n`, `bins` and `psi` for each group and column with values in both inputs, including empty bins."""
    edges = quantile_edges(baseline, columns)
    expected = _bin_shares(baseline, [], edges).selectExpr(
        "column_name", "shares AS expected"
    )
    terms = F.zip_with("shares", "expected", lambda p, q: (p - q) * F.ln(p / q))
    psi = F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term)
    joined_df = join_on(_bin_shares(df, keys, edges), expected, ["column_name"])
    return joined_df.select(
        *keys, "column_name", "n", F.size("shares").alias("bins"), psi.alias("psi")
    )


def _bin_shares(
    df: DataFrame, keys: Sequence[str], edges: Mapping[str, Sequence[float]]
) -> DataFrame:
    """Return the count `n` and the bin proportions `shares` for each group and column with finite values."""

    def build_aggregates(name: str, value: Column) -> dict[str, Column]:
        cumulative_counts = (F.count_if(value <= edge) for edge in edges[name])
        return {
            "n": F.count(value),
            "upto": F.array(*cumulative_counts, F.count(value)),
        }

    def compute_bin_share(cumulative_count: Column, index: Column) -> Column:
        prev_count = F.coalesce(F.get("upto", index - 1), F.lit(0))
        return F.greatest(
            (cumulative_count - prev_count) / column("n"), F.lit(MIN_BIN_SHARE)
        )

    counts = aggregate_per_column(
        df, keys, {name: finite(name) for name in edges}, build_aggregates
    )
    return counts.filter("n > 0").withColumn(
        "shares", F.transform("upto", compute_bin_share)
    )
