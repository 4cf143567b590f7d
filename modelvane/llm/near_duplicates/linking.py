"""Link similar texts that share an LSH band, without enumerating all candidate pairs.

Texts connected through buckets form a candidate cluster, which is split into blocks of bounded size. A task
receives a block's vectors once, along with a pivot for each: the most representative text in its buckets. Almost
all clusters fit in one block and need no further work, and the pivots link large duplicate groups in linear time.

In a large cluster almost all texts share a band, so bands cannot narrow the search for the remaining edges. These
are found by prefix filtering (Xiao, Wang, Lin and Yu 2008), which is exact: two similar texts must share one of
their rarest shingles, with little unshared weight before it. These prefix shingles then serve as buckets. Their
texts are compared first with the pivots, then with each other if they are still in different components. As a
result, no link between texts that share a band is missed, regardless of bucket size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelvane.functions.values import named
from modelvane.llm.arrays import flatten_binary, row_indices
from modelvane.llm.frames import iter_chunks
from modelvane.llm.near_duplicates.components import connected_components
from modelvane.llm.near_duplicates.settings import Similarity
from modelvane.llm.near_duplicates.verification import reach, spanning_links
from modelvane.operators.joins import Lookup, skew_aware_join, lookup_join
from modelvane.session import materialize


def linked_components(vectors: DataFrame, similarity: Similarity) -> DataFrame:
    """Return the `node` and `component` of each vector with a verified match. `vectors` must be materialized."""
    members = materialize(
        _candidate_members(_band_members(vectors, similarity.least), None)
    )
    blocks = _assign_blocks(members, similarity)
    comparison_groups = _pivot_comparison_groups(
        Lookup(blocks, ["node"]).join(members, "inner")
    )
    components = connected_components(
        _verify(comparison_groups, vectors, similarity), similarity.task_links
    )

    multi_block_nodes = blocks.filter("n_blocks > 1")
    if multi_block_nodes.isEmpty():
        return components
    members = _prefix_members(
        Lookup(multi_block_nodes, ["node"]).join(vectors, "inner"), similarity.least
    )
    for build_groups in (
        lambda df: _pivot_comparison_groups(df.filter("component != pivot.component")),
        _cross_block_comparison_groups,
    ):
        members = materialize(_candidate_members(members, components))
        if members.isEmpty():
            break
        edges = _verify(build_groups(members), vectors, similarity)
        components = connected_components(
            edges.union(components), similarity.task_links
        )
    return components


def _band_members(vectors: DataFrame, least: float) -> DataFrame:
    """Return one row per `node` and band (`bucket`), with the node's `total` weight, `reach` and `size`."""
    return vectors.select(
        "node",
        "total",
        reach(F.col("total"), F.col("private"), least).alias("reach"),
        (F.length("weights") / 4).alias("size"),
        F.explode("bands").alias("bucket"),
    )


def _prefix_members(vectors: DataFrame, least: float) -> DataFrame:
    """Return one row per `node` and prefix shingle, with its `reach` assuming that is the rarest shared shingle."""

    def explode_prefixes(batches):
        for texts, totals, shingles, weights in iter_chunks(batches):
            weights, offsets = flatten_binary(weights, np.float32)
            row_ids = row_indices(offsets)
            prefix_sums = np.cumsum(weights, dtype=np.float64) - weights
            total = totals.to_numpy()[row_ids]
            skipped_weight = prefix_sums - prefix_sums[offsets[row_ids]]
            members = {
                "text": texts.take(row_ids),
                "total": total,
                "reach": reach(total, skipped_weight, least),
            }
            members["bucket"], _ = flatten_binary(shingles, np.int64)
            yield pa.record_batch(members).filter(
                total - skipped_weight >= least * total
            )

    texts = vectors.select(
        F.struct("node", "block", "share", "is_vast").alias("text"),
        "total",
        "shingles",
        "weights",
    )
    schema = f"{texts.select('text').schema.toNullable().toDDL()}, total double, reach double, bucket bigint"
    return texts.mapInArrow(explode_prefixes, schema).select(
        "text.*", "total", "reach", "bucket"
    )


def _candidate_members(members: DataFrame, components: DataFrame | None) -> DataFrame:
    """Keep members that could match a text from another `component` in their bucket, and add the bucket's `pivot`."""
    if components is None:
        members = members.withColumn("component", F.col("node"))
    else:
        members = Lookup(components, ["node"]).join(members.drop("component", "pivot"))
        members = members.withColumn("component", F.coalesce("component", "node"))
    pivot_score = (F.col("reach") / F.col("total")).alias("typicality")
    aggregations = {
        "is_open": F.min("component") < F.max("component"),
        "pivot": F.max(F.struct(pivot_score, "node", "component")),
        "least_total": F.min("total"),
        "most_reach": F.max("reach"),
    }
    buckets = (
        members.groupBy("bucket")
        .agg(*named(aggregations))
        .filter("is_open")
        .drop("is_open")
    )
    joined = lookup_join(members, buckets, ["bucket"], "inner")
    return joined.filter("reach >= least_total AND total <= most_reach").select(
        *members.columns, "pivot"
    )


def _assign_blocks(members: DataFrame, similarity: Similarity) -> DataFrame:
    """Return each node's `block`, the fraction of a block it fills (`share`), and its candidate cluster's `n_blocks`.

    `is_vast` is true if the cluster has more blocks than the text has prefix shingles.
    """
    pivot_edges = members.selectExpr("node AS left", "pivot.node AS right")
    block_fraction = F.greatest(
        F.max("size") / similarity.block_shingles, F.lit(1 / similarity.block_texts)
    )
    nodes = members.groupBy("node").agg(
        block_fraction.alias("share"), F.max("size").alias("size")
    )
    nodes = materialize(
        nodes.join(
            connected_components(pivot_edges, similarity.task_links).hint("merge"),
            "node",
        )
    )
    large_clusters = (
        nodes.groupBy("component")
        .agg(F.ceil(F.sum("share")).alias("n_blocks"))
        .filter("n_blocks > 1")
    )
    nodes = lookup_join(nodes, large_clusters, ["component"]).fillna({"n_blocks": 1})
    block_id = F.xxhash64("component", F.pmod(F.xxhash64("node"), "n_blocks"))
    is_oversized = F.col("n_blocks") > F.col("size") * (1 - similarity.threshold)
    return materialize(
        nodes.select(
            "node",
            block_id.alias("block"),
            "share",
            "n_blocks",
            is_oversized.alias("is_vast"),
        )
    )


def _pivot_comparison_groups(members: DataFrame) -> DataFrame:
    """Build one comparison group (`meeting`) per block, containing its members and each one's top-scoring pivot."""
    nodes = members.groupBy("block", "node", "component").agg(
        F.max("pivot").alias("pivot")
    )
    group_members = F.inline(
        F.array(
            F.struct("node", "component"), F.struct("pivot.node", "pivot.component")
        )
    )
    return nodes.select(F.col("block").alias("meeting"), group_members).distinct()


def _cross_block_comparison_groups(members: DataFrame) -> DataFrame:
    """Build one comparison group (`meeting`) per block pair, from texts that share a bucket and could still match."""
    # A cell is the part of a bucket within one block. It is pure if all its texts are in one component. The
    # bucket's largest component gets separate cells, which are never paired with each other.
    aggregations = {
        "pure": F.when(F.min("component") == F.max("component"), F.min("component")),
        "least_total": F.min("total"),
        "most_reach": F.max("reach"),
        "texts": F.collect_list(F.struct("node", "component")),
    }
    cells = materialize(
        _flag_largest_component(members)
        .groupBy("bucket", "block", "is_main")
        .agg(*named(aggregations))
    )
    other_cells = cells.filter("NOT is_main").select(
        "bucket", F.struct("block", *aggregations).alias("other")
    )
    pairs = (
        skew_aware_join(cells, other_cells, ["bucket"])
        .filter(
            "(is_main OR block <= other.block) AND coalesce(pure != other.pure, true)"
        )
        .filter("least_total <= other.most_reach AND other.least_total <= most_reach")
    )
    group_id = F.xxhash64(
        F.least("block", "other.block"), F.greatest("block", "other.block")
    )
    group_members = F.array_distinct(
        F.flatten(F.collect_list(F.concat("texts", "other.texts")))
    )
    return (
        pairs.groupBy(group_id.alias("meeting"))
        .agg(group_members.alias("texts"))
        .select("meeting", F.inline("texts"))
    )


def _flag_largest_component(members: DataFrame) -> DataFrame:
    """Add `is_main`, which marks a bucket's largest component.

    In an oversized cluster (`is_vast`), a bucket's texts are scattered across blocks and would be compared one pair
    at a time. In that case, the largest component and the remaining texts are separately regrouped into full blocks.
    """
    component_sizes = members.groupBy("bucket", "component").agg(
        F.sum("share").alias("share")
    )
    largest_component = F.max(F.struct("share", "component"))
    buckets = component_sizes.groupBy("bucket").agg(
        largest_component.alias("main"), F.sum("share").alias("whole")
    )
    flagged = lookup_join(members, buckets, ["bucket"]).withColumn(
        "is_main", F.expr("component = main.component")
    )
    n_blocks = F.expr("greatest(1, ceil(if(is_main, main.share, whole - main.share)))")
    bucket_block_id = F.xxhash64(
        "bucket", "is_main", F.pmod(F.xxhash64("node"), n_blocks)
    )
    return flagged.withColumn(
        "block", F.when(F.col("is_vast"), bucket_block_id).otherwise(F.col("block"))
    )


def _verify(seats: DataFrame, vectors: DataFrame, similarity: Similarity) -> DataFrame:
    """Compare the vectors in each comparison group of `seats` and return the edges that connect their components."""
    group_vectors = skew_aware_join(
        vectors.drop("digest"), materialize(seats), ["node"]
    )
    return group_vectors.groupBy("meeting").applyInArrow(
        lambda group: spanning_links(group, similarity.least),
        "left bigint, right bigint",
    )
