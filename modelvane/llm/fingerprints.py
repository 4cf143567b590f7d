"""Document fingerprints based on polynomial prefix hashes (Karp and Rabin 1987).

For each prefix of a text, the prefix array stores the sum of its code points weighted by powers of a base,
modulo a prime. The last entry fingerprints the whole text, and the difference of two entries fingerprints
the span between them. Any two spans can therefore be compared in constant time, and a binary search on
length finds the longest common extension of two texts from any pair of positions.

Three primes give a 96-bit hash. Accidental collisions are negligible, but adversarial ones are possible.

These are column functions and require no shuffle. Positions are zero-based code point offsets, null text is
treated as empty, and spans are clipped to the bounds of the text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from modelvane.functions.values import ColumnOrName, column
from modelvane.llm.arrays import as_structs, code_points, concat_ranges
from modelvane.llm.frames import chunked_arrow_udf, sanitize_text

# The three largest primes below 2^32, so that products fit in 64 bits, and an arbitrary base for each.
PRIMES = (4_294_967_291, 4_294_967_279, 4_294_967_231)
BASES = (2_654_435_761, 2_246_822_519, 3_266_489_917)

_MODULI = np.array(PRIMES, np.uint64)[:, None]


def fingerprint(text: ColumnOrName) -> Column:
    """Return a 32-digit hex fingerprint (length and hashes). Barring collisions, only identical texts share one."""

    def compute_fingerprints(texts):
        return PrefixHashes.of(texts).fingerprints()

    return chunked_arrow_udf(compute_fingerprints, "string")(sanitize_text(text))


def span_fingerprint(
    text: ColumnOrName, start: ColumnOrName, length: ColumnOrName
) -> Column:
    """Return the position-independent `fingerprint` of a span. A null start or length is treated as 0."""

    def compute_span_fingerprints(texts, starts, lengths):
        hashes = PrefixHashes.of(texts)
        starts = starts.to_numpy().clip(0, hashes.lengths)
        return hashes.span_fingerprints(
            starts, lengths.to_numpy().clip(0, hashes.lengths - starts)
        )

    return chunked_arrow_udf(compute_span_fingerprints, "string")(
        sanitize_text(text), _long_or_zero(start), _long_or_zero(length)
    )


def common_extension(
    text: ColumnOrName,
    start: ColumnOrName,
    other_text: ColumnOrName,
    other_start: ColumnOrName,
) -> Column:
    """Count the consecutive code points that match from the given positions. A null start is treated as 0."""

    def compute_extensions(texts, starts, other_texts, other_starts):
        left = PrefixHashes.of(texts)
        right = PrefixHashes.of(other_texts)
        positions = starts.to_numpy().clip(
            0, left.lengths
        ), other_starts.to_numpy().clip(0, right.lengths)
        return pa.array(left.extension(right, *positions))

    args = (
        sanitize_text(text),
        _long_or_zero(start),
        sanitize_text(other_text),
        _long_or_zero(other_start),
    )
    return chunked_arrow_udf(compute_extensions, "bigint")(*args)


def compare_texts(text: ColumnOrName, other_text: ColumnOrName) -> Column:
    """Compare two versions of a text using only their prefix hashes. Return a struct with these fields:

    fingerprint, other_fingerprint: the fingerprints of the full texts.
    common_prefix, common_suffix: the shared prefix and suffix lengths in code points. They never overlap.
    likeness: their sum divided by the longer text's length; 1 only for identical texts, including empty ones.
    """

    def compare_batch(texts, other_texts):
        left = PrefixHashes.of(texts)
        right = PrefixHashes.of(other_texts)
        min_len, max_len = np.sort([left.lengths, right.lengths], axis=0)
        prefix = left.extension(right, np.zeros_like(min_len), np.zeros_like(min_len))
        suffix = np.minimum(
            left.extension(right, left.lengths, right.lengths, backward=True),
            min_len - prefix,
        )
        return as_structs(
            fingerprint=left.fingerprints(),
            other_fingerprint=right.fingerprints(),
            common_prefix=prefix,
            common_suffix=suffix,
            likeness=np.divide(
                prefix + suffix, max_len, out=np.ones(len(max_len)), where=max_len > 0
            ),
        )

    schema = "fingerprint string, other_fingerprint string, common_prefix bigint, common_suffix bigint, likeness double"
    return chunked_arrow_udf(compare_batch, schema)(
        sanitize_text(text), sanitize_text(other_text)
    )


@dataclass(frozen=True)
class PrefixHashes:
    """Concatenated prefix hash arrays for a batch of texts, with one row of `sums` per prime."""

    sums: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    inverse_powers: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> PrefixHashes:
        points, offsets = code_points(texts)
        lengths = np.diff(offsets)
        positions = concat_ranges(0, lengths)
        n_powers = lengths.max(initial=0) + 1
        sums = np.zeros((len(PRIMES), len(points) + 1), np.uint64)
        for row, prime, powers in zip(sums, PRIMES, _modular_powers(BASES, n_powers)):
            np.cumsum(powers[positions] * points % prime, out=row[1:])
        inverses = [pow(base, -1, prime) for base, prime in zip(BASES, PRIMES)]
        return cls(sums, offsets[:-1], lengths, _modular_powers(inverses, n_powers))

    def span_hashes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Hash one span per text, normalized so that the result is independent of the span's position."""
        flat_starts = self.starts + starts
        difference = self.sums[:, flat_starts + lengths] - self.sums[:, flat_starts]
        return difference % _MODULI * self.inverse_powers[:, starts] % _MODULI

    def span_fingerprints(self, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
        components = np.vstack(
            [lengths.astype(np.uint64), self.span_hashes(starts, lengths)]
        ).T.astype(">u4")
        return pa.array([row.tobytes().hex() for row in components], pa.string())

    def fingerprints(self) -> pa.Array:
        return self.span_fingerprints(np.zeros_like(self.lengths), self.lengths)

    def extension(
        self,
        other: PrefixHashes,
        pos: np.ndarray,
        other_pos: np.ndarray,
        backward: bool = False,
    ) -> np.ndarray:
        """Return each row's longest match length starting at the two positions, or ending there if `backward`."""
        high = (
            np.minimum(pos, other_pos)
            if backward
            else np.minimum(self.lengths - pos, other.lengths - other_pos)
        )
        low = np.zeros_like(high)
        while (low < high).any():
            mid = (low + high + 1) // 2
            shift = mid if backward else 0
            is_equal = (
                self.span_hashes(pos - shift, mid)
                == other.span_hashes(other_pos - shift, mid)
            ).all(axis=0)
            low = np.where(is_equal, mid, low)
            high = np.where(is_equal, high, mid - 1)
        return low


def _long_or_zero(value: ColumnOrName) -> Column:
    return F.coalesce(column(value).cast("long"), F.lit(0))


def _modular_powers(bases: tuple[int, ...] | list[int], count: int) -> np.ndarray:
    """Compute the first `count` powers of each base modulo its prime, doubling the table each iteration."""
    powers = np.ones((len(bases), 1), np.uint64)
    factors = np.array(bases, np.uint64)[:, None]
    while (n_computed := powers.shape[1]) < count:
        powers = np.hstack(
            [powers, powers[:, : count - n_computed] * factors % _MODULI]
        )
        factors = factors * factors % _MODULI
    return powers
