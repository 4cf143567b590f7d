"""Similarity settings and per-task limits for near-duplicate detection."""

from __future__ import annotations

from dataclasses import dataclass

# Weights are stored in single precision, so a similarity this close below the threshold is treated as equal to it.
_TOLERANCE = 1e-7


@dataclass(frozen=True)
class Similarity:
    """Near-duplicate settings. Texts match if the weighted Jaccard similarity of their shingles reaches `threshold`.

    shingle_words: number of words per shingle. A shorter text becomes a single shingle.
    bands, band_samples: number of LSH bands and samples per band. Texts are compared if any band matches in full. The
        defaults miss one in 20,000 pairs exactly at the threshold, and one in 5 billion at a similarity of 0.9.

    The remaining settings limit memory per task and do not affect the result:

    shard_bytes: bytes of text per shard. Counting a shard's shingles takes about 20 times as much memory.
    fan_out: maximum number of shards aggregated at once. With the defaults, counts are shuffled once for up
        to 100 GB of distinct text, and twice for up to 1.6 PB.
    block_texts, block_shingles: number of texts and shingles per verification block.
    task_links: maximum number of edges for in-memory connected components. Larger graphs are contracted first.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 25
    band_samples: int = 5
    shard_bytes: int = 6 * 2**20
    fan_out: int = 2**14
    block_texts: int = 200
    block_shingles: int = 2**19
    task_links: int = 1_000_000

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(vars(self).values()) <= 0
            or self.fan_out < 2
        ):
            raise ValueError(
                "all settings must be positive, the threshold at most 1 and the fan-out at least 2"
            )

    @property
    def least(self) -> float:
        """The minimum computed similarity for a match, allowing for floating-point error."""
        return self.threshold - _TOLERANCE
