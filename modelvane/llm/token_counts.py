"""Exact token counts for a byte-level BPE vocabulary, using vectorized merges.

Each batch of texts is split into pre-tokens, which are deduplicated and stored in one ragged array of
symbols. Each iteration merges the lowest-ranked pair of every sequence at once. A sequence with no
mergeable pairs is removed from the array, and its remaining symbols are its tokens.
"""

from __future__ import annotations

import json
import re
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from modelvane.functions.values import ColumnOrName
from modelvane.llm.arrays import (
    as_binary,
    code_points,
    flatten_binary,
    lengths_to_offsets,
    map_code_points,
    row_sums,
    run_starts,
)
from modelvane.llm.frames import chunked_arrow_udf, sanitize_text

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)

# Suffixes that form a single pre-token with a preceding apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

# Bytes that a vocabulary file maps to the same code point. All other bytes map to code points from U+0100 up.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

# Sentinel ranks for a pair with no merge rule and for the last symbol of a sequence.
_UNMERGED, _LAST = 2**31 - 2, 2**31 - 1


def count_tokens(
    docs: DataFrame, vocabulary: Vocabulary, *, text_col: ColumnOrName = "text"
) -> DataFrame:
    """Add `n_tokens`, the token count of the full text, without adding BOS or EOS tokens.

    A special token such as `<|endoftext|>` inside a text counts as one. Null and empty texts have zero tokens.
    Rows are counted independently, so no shuffle is required and duplicate rows are preserved.
    """
    return docs.withColumn(
        "n_tokens",
        chunked_arrow_udf(vocabulary.count, "bigint")(sanitize_text(text_col)),
    )


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's merge rules. They are serialized with each task; their size depends only on the file.

    byte_symbols: the symbol ID of each byte.
    pairs, merged: each merge's two input symbols packed into one integer, and its output symbol, indexed by rank.
    bridged: for each pair of adjacent bytes, whether any merge spans the boundary between them.
    special: the special tokens, which always count as one token each.
    """

    byte_symbols: np.ndarray
    pairs: pd.Index
    merged: np.ndarray
    bridged: np.ndarray
    special: tuple[str, ...]

    @classmethod
    def load(cls, path: str | Path) -> Vocabulary:
        """Read a byte-level BPE tokenizer in the JSON format of the `tokenizers` library."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        if not _is_plain_byte_bpe(config):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        token_ids = config["model"]["vocab"]
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        ]
        unprintable = sorted(set(range(256)).difference(_PRINTABLE_BYTES))
        char_to_byte = {chr(byte): byte for byte in _PRINTABLE_BYTES}
        char_to_byte |= {chr(0x100 + i): byte for i, byte in enumerate(unprintable)}
        bridged = np.zeros(2**16, bool)
        bridged[
            [
                char_to_byte[left[-1]] << 8 | char_to_byte[right[0]]
                for left, right in merges
            ]
        ] = True
        return cls(
            byte_symbols=np.array(
                [
                    token_ids[char]
                    for char in sorted(char_to_byte, key=char_to_byte.get)
                ],
                np.int32,
            ),
            pairs=pd.Index(
                [token_ids[left] << 32 | token_ids[right] for left, right in merges],
                dtype=np.int64,
            ),
            merged=np.array(
                [token_ids[left + right] for left, right in merges], np.int32
            ),
            bridged=bridged,
            special=tuple(
                sorted(
                    (token["content"] for token in config["added_tokens"]),
                    key=len,
                    reverse=True,
                )
            ),
        )

    def count(self, texts: pa.Array) -> pa.Array:
        if not self.special:
            return pa.array(self._count_ordinary(texts))
        parts = pc.split_pattern_regex(texts, "|".join(map(re.escape, self.special)))
        n_parts = pc.list_value_length(parts).to_numpy()
        return pa.array(
            row_sums(self._count_ordinary(parts.flatten()), lengths_to_offsets(n_parts))
            + n_parts
            - 1
        )

    def _count_ordinary(self, texts: pa.Array) -> np.ndarray:
        data, text_offsets = flatten_binary(texts)
        is_start = np.ones(len(data) + 1, bool)
        # Splitting at boundaries that no merge spans leaves the tokens unchanged and saves iterations on long words.
        is_start[1:-1] = ~self.bridged[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_start[:-1][data & 0xC0 != 0x80] |= _is_pre_token_start(*code_points(texts))
        offsets = np.flatnonzero(is_start)
        sequences = as_binary(data, offsets).dictionary_encode()
        n_tokens = self._surviving_symbols(*flatten_binary(sequences.dictionary))
        return row_sums(
            n_tokens[sequences.indices.to_numpy()],
            np.searchsorted(offsets, text_offsets),
        )

    def _surviving_symbols(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the number of symbols in each byte sequence after all merges are applied."""
        symbols = self.byte_symbols[data]
        lengths = np.diff(offsets)
        token_counts = lengths.copy()
        active_indices = np.arange(len(lengths))
        ranks = self._ranks(symbols, np.roll(symbols, -1))
        ranks[offsets[1:] - 1] = _LAST
        while len(active_indices):
            min_ranks = np.minimum.reduceat(ranks, offsets[:-1])
            can_merge = min_ranks < _UNMERGED
            target_ranks = np.repeat(np.where(can_merge, min_ranks, -1), lengths)
            merge_indices = _drop_overlapping_pairs(
                np.flatnonzero(ranks == target_ranks)
            )
            symbols[merge_indices] = self.merged[ranks[merge_indices]]
            ranks[merge_indices] = ranks[merge_indices + 1]

            keep_mask = target_ranks >= 0
            is_new_pair = np.zeros(len(symbols), bool)
            keep_mask[merge_indices + 1] = False
            is_new_pair[merge_indices] = is_new_pair[merge_indices - 1] = True
            keep_indices = np.flatnonzero(keep_mask)
            symbols = symbols[keep_indices]
            ranks = ranks[keep_indices]
            stale_indices = np.flatnonzero(is_new_pair[keep_indices] & (ranks != _LAST))
            ranks[stale_indices] = self._ranks(
                symbols[stale_indices], symbols[stale_indices + 1]
            )

            offsets = np.append(0, np.flatnonzero(ranks == _LAST) + 1)
            active_indices = active_indices[can_merge]
            lengths = np.diff(offsets)
            token_counts[active_indices] = lengths
        return token_counts

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self.pairs.get_indexer(left.astype(np.int64) << 32 | right)
        return np.where(ranks < 0, _UNMERGED, ranks).astype(np.int32)


def _is_plain_byte_bpe(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
    ]
    unsupported += map(
        model.get,
        ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"),
    )
    unsupported += (
        token.get(flag)
        for token in config["added_tokens"]
        for flag in ("single_word", "lstrip", "rstrip")
    )
    return (
        model.get("type") == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and not any(unsupported)
    )


def _drop_overlapping_pairs(positions: np.ndarray) -> np.ndarray:
    """Keep every other pair in each run of consecutive positions, as in 'aaaa', starting from the left."""
    indices = np.arange(len(positions))
    starts = run_starts(positions - indices)
    return positions[
        (indices - np.repeat(starts, np.diff(starts, append=len(positions)))) & 1 == 0
    ]


def _character_kind(character: str) -> int:
    if character.isspace() and character not in "\x1c\x1d\x1e\x1f":
        return _SPACE
    if character.isalpha() or pc.utf8_is_alpha(character).as_py():
        return _LETTER
    return _NUMBER if pc.utf8_is_numeric(character).as_py() else _OTHER


def _is_pre_token_start(char_codes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the characters that start a pre-token.

    A pre-token is a contraction or a run of characters of the same kind. The last whitespace character before
    a run is split from any preceding whitespace and, if it is a space, becomes part of the run.
    """
    kinds = map_code_points(char_codes, _character_kind, np.uint8)
    is_text_start = np.zeros(len(char_codes) + 1, bool)
    is_text_start[offsets] = True
    precedes_run = (kinds[:-1] == _SPACE) & (kinds[1:] != _SPACE) & ~is_text_start[1:-1]
    is_start = is_text_start.copy()
    is_start[1:-1] |= (kinds[:-1] != kinds[1:]) & ~(
        precedes_run & (char_codes[:-1] == ord(" "))
    )
    is_start[:-2] |= precedes_run

    apostrophes = np.flatnonzero(is_start[:-1] & (char_codes == ord("'")))
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, char in enumerate(suffix, start=1):
            matches = matches[~is_text_start[matches + offset]]
            matches = matches[char_codes[matches + offset] == ord(char)]
        is_start[matches + 1], is_start[matches + 1 + len(suffix)] = False, True
    return is_start[:-1]
