"""Connected components of arbitrary graphs using randomized contraction (Bögeholz, Brand and Todor 2020)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelvane.operators.joins import Lookup
from modelvane.session import materialize


def connected_components(
    edges: DataFrame, max_local_edges: int, depth: int = 0
) -> DataFrame:
    """Label each `node` of the (`left`, `right`) edges with a `component` id, which is one of that component's nodes.

    While the edge count exceeds `max_local_edges`, each node is merged into its lowest-ranked neighbour under a
    random ordering. This shrinks the graph by a constant factor, even if it is one long chain. The remaining graph
    is solved in a single task. The result is materialized.
    """
    endpoints = F.least("left", "right").alias("left"), F.greatest(
        "left", "right"
    ).alias("right")
    edges = materialize(
        edges.filter(F.col("left") != F.col("right")).select(*endpoints).distinct()
    )
    if edges.count() <= max_local_edges:
        return materialize(
            edges.repartition(1).mapInArrow(
                _local_components, "node bigint, component bigint"
            )
        )

    def rank_node(node_col: str) -> Column:
        return F.struct(
            F.xxhash64(node_col, F.lit(depth)).alias("place"),
            F.col(node_col).alias("node"),
        )

    neighbours = edges.toDF("node", "other").unionByName(edges.toDF("other", "node"))
    min_ranked_node = F.least(rank_node("node"), F.min(rank_node("other")))["node"]
    parents = materialize(
        neighbours.groupBy("node").agg(min_ranked_node.alias("parent"))
    )
    for endpoint in ("left", "right"):
        edges = (
            Lookup(parents.toDF(endpoint, "parent"), [endpoint])
            .join(edges)
            .drop(endpoint)
            .withColumnRenamed("parent", endpoint)
        )
    contracted = connected_components(edges, max_local_edges, depth + 1).toDF(
        "parent", "component"
    )
    merged = Lookup(contracted, ["parent"]).join(parents)
    return materialize(
        merged.select("node", F.coalesce("component", "parent").alias("component"))
    )


def _local_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Find components in memory by repeatedly hooking each root to its smallest neighbour and compressing paths."""
    if not (batches := list(batches)):
        return
    endpoints = np.stack(
        [values.to_numpy() for values in pa.Table.from_batches(batches).columns]
    )
    nodes, endpoints = np.unique(endpoints, return_inverse=True)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots != (grandparents := roots[roots])).any():
            roots = grandparents
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    yield pa.record_batch({"node": nodes, "component": nodes[roots]})
