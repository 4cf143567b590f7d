"""K-means clustering that verifies convergence and guarantees non-empty clusters."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelvane.functions.values import column, number_literal, quoted
from modelvane.operators.groups import has_min_distinct_rows


@dataclass(frozen=True)
class Clusters:
    """A fitted k-means model: the centroids over `columns`, and the fraction of training rows in each cluster."""

    columns: Sequence[str]
    centres: list[list[float]]
    shares: list[float]

    @classmethod
    def fit(
        cls, df: DataFrame, k: int, seed: int = 0, tolerance: float = 0.09
    ) -> Clusters | None:
        """Fit `k` clusters on all columns of `df`, or return None if it has fewer than `k` distinct rows.

        Every cluster is non-empty and its centroid lies within `tolerance` of the mean of its points. MLlib
        guarantees neither, so its result is checked and iteratively refined until both hold.
        """
        if not has_min_distinct_rows(df, k):
            return None
        vectors_df = df.select(
            array_to_vector(F.array(*map(column, df.columns))).alias("features")
        )
        initial_centroids = (
            KMeans(k=k, seed=seed, tol=tolerance).fit(vectors_df).clusterCenters()
        )
        return cls.settle(
            df, [centroid.tolist() for centroid in initial_centroids], k, tolerance
        )

    @classmethod
    def settle(
        cls, df: DataFrame, centroids: list[list[float]], k: int, tolerance: float
    ) -> Clusters:
        """Run Lloyd's algorithm from `centroids` until convergence.

        An empty cluster is reinitialized at the point furthest from the remaining centroids.
        """
        columns = df.columns
        means = F.array(*(F.avg(column(name)) for name in columns))
        while True:
            cluster_stats = sorted(
                df.groupBy(_nearest(columns, centroids))
                .agg(F.count("*"), means)
                .collect()
            )
            if len(cluster_stats) == k and all(
                math.dist(centroids[i], mean) <= tolerance
                for i, _, mean in cluster_stats
            ):
                n_rows = sum(n for _, n, _ in cluster_stats)
                return cls(
                    columns, centroids, [n / n_rows for _, n, _ in cluster_stats]
                )
            centroids = [mean for _, _, mean in cluster_stats]
            if len(centroids) < k:
                min_distance = F.array_min(_distances(columns, centroids))
                centroids.append(
                    df.agg(
                        F.max_by(F.array(*map(column, columns)), min_distance)
                    ).first()[0]
                )

    def nearest(self) -> Column:
        """Return the id of each row's nearest centroid, breaking ties by lowest id."""
        return _nearest(self.columns, self.centres)


def _distances(columns: Sequence[str], centroids: Sequence[Sequence[float]]) -> Column:
    squared_distances = (
        " + ".join(
            f"pow({quoted(name)} - {number_literal(coord)}, 2)"
            for name, coord in zip(columns, centroid)
        )
        for centroid in centroids
    )
    return F.expr(f"array({', '.join(squared_distances)})")


def _nearest(columns: Sequence[str], centroids: Sequence[Sequence[float]]) -> Column:
    distances = _distances(columns, centroids)
    return (
        (F.array_position(distances, F.array_min(distances)) - 1)
        .cast("int")
        .alias("nearest")
    )
