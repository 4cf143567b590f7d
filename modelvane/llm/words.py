"""Word tokenization of a batch of texts into flat arrays.

A word is a run of ASCII letters, ASCII digits and non-ASCII characters. Only A-Z are lowercased.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from modelvane.llm.arrays import (
    as_binary,
    flatten_binary,
    lengths_to_offsets,
    concat_ranges,
    splitmix64,
)

# Maps each UTF-8 byte to its lowercase form, or to 0 if it is a word separator.
_WORD_BYTES = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 0 for byte in range(256)
).lower()

_GRAM_FACTOR = np.uint64(0xD6E8FEB86659FD93)


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch's words in order, as bytes (`spellings`) and 64-bit `hashes`, with `offsets` marking text boundaries."""

    spellings: pa.Array
    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        data, text_offsets = flatten_binary(texts)
        data = np.frombuffer(data.tobytes().translate(_WORD_BYTES), np.uint8)
        is_word_byte = data != 0
        # Entry i is true if bytes i - 1 and i belong to the same word.
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
        continues_word[text_offsets] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        lengths = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1 - starts

        word_bytes = data[is_word_byte]
        word_offsets = lengths_to_offsets(lengths)
        hash_terms = splitmix64(np.arange(lengths.max(initial=0)))[
            concat_ranges(0, lengths)
        ]
        hash_terms *= word_bytes
        hashes = splitmix64(np.add.reduceat(hash_terms, word_offsets[:-1]))
        return cls(
            as_binary(word_bytes, word_offsets),
            hashes,
            np.searchsorted(starts, text_offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)


def gram_hashes(word_hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return a 64-bit hash of each word n-gram. The caller must skip n-grams that cross a text boundary."""
    count = max(0, len(word_hashes) - ngram_size + 1)
    hashes = np.zeros(count, np.uint64)
    for offset in range(ngram_size):
        hashes += word_hashes[offset : offset + count]
        hashes *= _GRAM_FACTOR
    return splitmix64(hashes)
