"""Improved consistent weighted sampling (Ioffe 2010).

A sample is a shingle paired with its quantized weight. The probability that two vectors produce the same sample
equals their weighted Jaccard similarity. Random values are derived by hashing the shingle, so they are
consistent across tasks without a shared lookup table.
"""

from __future__ import annotations

import numpy as np

from modelvane.llm.arrays import splitmix64

# Number of shingles sampled per chunk, chosen so that their random values fit in the CPU cache.
_CHUNK_SHINGLES = 128


def weighted_samples(
    shingles: np.ndarray, weights: np.ndarray, n_samples: int
) -> np.ndarray:
    """Return the hashes of `n_samples` independent samples from a vector of positive weights."""
    sample_ids = np.arange(n_samples)
    salts = splitmix64(np.arange(2 * n_samples)).reshape(2, n_samples, 1)
    min_log_a = np.full(n_samples, np.inf)
    best_shingles = np.zeros(n_samples, np.uint64)
    best_steps = np.zeros(n_samples, np.int64)
    for start in range(0, len(shingles), _CHUNK_SHINGLES):
        chunk = slice(start, start + _CHUNK_SHINGLES)
        r_bits, c_bits = splitmix64(salts ^ shingles[chunk])
        # In the paper's notation, r and c follow Gamma(2, 1), and beta is uniform.
        r = -np.log(_uniform(r_bits, 0) * _uniform(r_bits, 1))
        c = -np.log(_uniform(c_bits, 0) * _uniform(c_bits, 1))
        beta = _uniform(r_bits, 2)
        steps = np.floor(np.log(weights[chunk]) / r + beta)
        log_a = np.log(c) - r * (steps - beta + 1)

        min_indices = log_a.argmin(axis=1)
        is_new_min = log_a[sample_ids, min_indices] < min_log_a
        min_log_a[is_new_min] = log_a[sample_ids, min_indices][is_new_min]
        best_shingles[is_new_min], best_steps[is_new_min] = (
            shingles[chunk][min_indices[is_new_min]],
            steps[sample_ids, min_indices][is_new_min],
        )
    return splitmix64(best_shingles + splitmix64(best_steps * n_samples + sample_ids))


def band_keys(
    shingles: np.ndarray, weights: np.ndarray, n_bands: int, samples_per_band: int
) -> np.ndarray:
    """Return one hash key per LSH band. Different bands produce different keys."""
    samples = weighted_samples(shingles, weights, n_bands * samples_per_band)
    return samples.reshape(n_bands, samples_per_band).sum(axis=1).view(np.int64)


def _uniform(bits: np.ndarray, field_index: int) -> np.ndarray:
    """Convert one of the three 21-bit fields in `bits` to a uniform value in the open interval (0, 1)."""
    field = (bits >> 21 * field_index).astype(np.int32) & (2**21 - 1)
    return (field.astype(np.float32) + 0.5) * 2.0**-21
