"""Near-duplicate detection using weighted MinHash.

1. `shingles` converts each distinct text to a TF-IDF vector, using exact counts from `frequencies`.
2. `sampling` applies improved consistent weighted sampling (ICWS) to each vector and hashes the samples into LSH bands.
3. `linking` verifies candidate pairs that share a band using weighted Jaccard similarity.
4. `components` clusters the verified pairs into connected components, and `classes` assigns each document its cluster.

No step applies a size cap or collects a whole duplicate group, a bucket or a shingle's documents in a single task.
"""

from modelvane.llm.near_duplicates.classes import (
    drop_near_duplicates,
    near_duplicate_classes,
)
from modelvane.llm.near_duplicates.settings import Similarity

__all__ = ["Similarity", "drop_near_duplicates", "near_duplicate_classes"]
