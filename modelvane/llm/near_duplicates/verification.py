"""Verify candidate pairs within a comparison group using weighted Jaccard similarity."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from modelvane.llm.arrays import (
    flatten_binary,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
)


def reach(
    total_weight: Column | np.ndarray,
    unshared_weight: Column | np.ndarray,
    min_similarity: float,
) -> Column | np.ndarray:
    """Return the maximum total weight of a matching text that lacks `unshared_weight` of this text's weight.

    The intersection is at most the remaining weight, and the union includes the match's total plus the unshared weight.
    """
    return (total_weight - unshared_weight) / min_similarity - unshared_weight


def spanning_links(group: pa.Table, min_similarity: float) -> pa.Table:
    """Return enough edges to connect the components of matching vectors, without listing every matching pair.

    Two vectors are compared if they share a band, are within each other's `reach` bound and are not yet connected.
    """
    shingles, offsets = flatten_binary(group["shingles"], np.uint64)
    weights, _ = flatten_binary(group["weights"], np.float32)
    vocabulary, columns = np.unique(shingles, return_inverse=True)
    bands = (
        group["bands"].combine_chunks().flatten().to_numpy().reshape(group.num_rows, -1)
    )
    components, totals, unique_totals = (
        group[name].to_numpy() for name in ("component", "total", "private")
    )
    upper_bounds = reach(totals, unique_totals, min_similarity)
    sizes = np.diff(offsets)

    labels = components.copy()
    dense_weights = np.zeros(len(vocabulary), np.float32)
    for i in range(1, group.num_rows):
        is_candidate = (
            (labels[:i] != labels[i])
            & (totals[:i] <= upper_bounds[i])
            & (totals[i] <= upper_bounds[:i])
        )
        candidates = np.flatnonzero(is_candidate)
        candidates = candidates[(bands[candidates] == bands[i]).any(axis=1)]
        if not len(candidates):
            continue
        row_slice = slice(offsets[i], offsets[i + 1])
        candidate_entries = concat_ranges(offsets[candidates], sizes[candidates])
        dense_weights[columns[row_slice]] = weights[row_slice]
        overlaps = np.minimum(
            dense_weights[columns[candidate_entries]], weights[candidate_entries]
        )
        intersections = row_sums(
            overlaps, lengths_to_offsets(sizes[candidates]), np.float64
        )
        dense_weights[columns[row_slice]] = 0
        matches = candidates[
            intersections
            >= min_similarity * (totals[i] + totals[candidates] - intersections)
        ]
        labels[np.isin(labels, labels[matches])] = labels[i]
    is_relabelled = labels != components
    return pa.table({"left": components[is_relabelled], "right": labels[is_relabelled]})
