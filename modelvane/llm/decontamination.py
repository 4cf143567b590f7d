"""Detect benchmark contamination in a corpus using winnowing (Schleimer, Wilkerson and Aiken 2003).

Each window of words is fingerprinted by its k-gram with the minimum hash. Identical windows select the same
k-gram, so a join on fingerprints finds every shared window. Each candidate match is then extended word by
word in both directions and kept if it covers a full window. This step compares the actual words, so the
result is exact.

The corpus is scanned once. A bounded-size Bloom filter prunes nearly all non-benchmark fingerprints before
the join. A benchmark too large for the filter only increases the filter's false positive rate.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelvane.functions.values import ColumnOrName, column, named
from modelvane.llm.arrays import (
    as_lists,
    lengths_to_offsets,
    row_indices_at,
    concat_ranges,
    run_starts,
    splitmix64,
)
from modelvane.llm.frames import (
    iter_chunks,
    join_lookup_table,
    map_texts,
    unpack_columns,
    sanitize_text,
)
from modelvane.llm.words import TokenizedTexts, gram_hashes
from modelvane.operators.joins import skew_aware_join, join_on
from modelvane.session import materialize

WINDOW_WORDS = 10

# The Bloom filter has one 64-bit slot per fingerprint, up to 32 MiB.
MAX_FILTER_SLOTS = 2**22

_BATCH_FINGERPRINTS = 2**15

# `before` holds the words preceding the fingerprint, nearest first; `after` holds the words starting at it.
_FINGERPRINT_SCHEMA = (
    "width int, hash bigint, position bigint, before array<binary>, after array<binary>"
)

_KEYS = ["doc_id", "text_hash"]


def find_contamination(
    docs_df: DataFrame,
    benchmark: DataFrame,
    *,
    id_col: ColumnOrName = "doc_id",
    text_col: ColumnOrName = "text",
    window: int = WINDOW_WORDS,
) -> DataFrame:
    """Report each document's overlap with `benchmark`, which must have `item_id` and `text` columns.

    A window is `window` consecutive words of a benchmark item. A shorter item forms a single window, and an
    item with no words has none. A document word is contaminated if it falls within an occurrence of a window.
    The output columns are:

    doc_id, n_words: the document id and word count (0 for null text).
    spans: ordered runs of contaminated words, each with a zero-based `start` and an exclusive `end`.
    item_ids: sorted, distinct ids of the matching items. Items with a null id still match but are not listed.

    Rows with duplicate or null ids are each evaluated on their own text.
    """
    word_counts_df, matches_df = _find_matching_spans(
        docs_df, benchmark, id_col, text_col, window
    )
    spans = F.collect_set(F.struct("start", "end"))
    positions = F.array_distinct(
        F.flatten(F.transform(spans, lambda span: F.sequence(span.start, span.end - 1)))
    )
    overlap_df = matches_df.groupBy(*_KEYS).agg(
        positions.alias("words"), F.collect_set("item_id").alias("items")
    )
    overlap_df = overlap_df.select(
        *_KEYS,
        _consecutive_runs(F.col("words")).alias("spans"),
        F.sort_array("items").alias("item_ids"),
    )
    array_cols = (
        F.coalesce(name, F.array()).alias(name) for name in ("spans", "item_ids")
    )
    return join_on(word_counts_df, overlap_df.hint("merge"), _KEYS, "left").select(
        "doc_id", "n_words", *array_cols
    )


def drop_contaminated(
    docs_df: DataFrame,
    benchmark: DataFrame,
    *,
    id_col: ColumnOrName = "doc_id",
    text_col: ColumnOrName = "text",
    window: int = WINDOW_WORDS,
) -> DataFrame:
    """Drop the rows for which `find_contamination` reports a match, leaving the rest unchanged."""
    word_counts_df, matches_df = _find_matching_spans(
        docs_df, benchmark, id_col, text_col, window
    )
    contaminated_df = materialize(matches_df.select(*_KEYS).distinct())
    return unpack_columns(
        join_lookup_table(
            docs_df,
            _keys(id_col, text_col),
            contaminated_df,
            "left_anti",
            word_counts_df,
        )
    )


def _keys(id_col: ColumnOrName, text_col: ColumnOrName) -> dict[str, Column]:
    return {"doc_id": column(id_col), "text_hash": F.xxhash64(column(text_col))}


def _find_matching_spans(
    docs_df: DataFrame,
    benchmark: DataFrame,
    id_col: ColumnOrName,
    text_col: ColumnOrName,
    window: int,
) -> tuple[DataFrame, DataFrame]:
    """Return per-document word counts and the spans that match a benchmark item for at least one full window."""
    if window < 1:
        raise ValueError("a window needs at least one word")
    item_fingerprints_df = materialize(_item_fingerprints(benchmark, window))
    keyed_df = docs_df.select(
        *named(_keys(id_col, text_col)), sanitize_text(text_col).alias("text")
    )
    scanned_df = materialize(_document_fingerprints(keyed_df, item_fingerprints_df))

    candidates_df = scanned_df.filter("hash IS NOT NULL").drop("n_words")
    pairs_df = skew_aware_join(candidates_df, item_fingerprints_df, ["width", "hash"])
    start = F.col("position") - _common_prefix_length("before", "item_before")
    end = F.col("position") + _common_prefix_length("after", "item_after")
    spans_df = pairs_df.select(
        *_KEYS, "item_id", "width", start.alias("start"), end.alias("end")
    )
    return scanned_df.filter("hash IS NULL").select(*_KEYS, "n_words"), spans_df.filter(
        "end - start >= width"
    )


def _item_fingerprints(benchmark: DataFrame, window: int) -> DataFrame:
    """Compute each benchmark item's fingerprints at its window `width`, deduplicated within the item."""

    def fingerprint_partition(batches):
        for ids, texts in iter_chunks(batches):
            words = TokenizedTexts.of(texts)
            widths = np.minimum(words.counts, window)
            for width in np.unique(widths[widths > 0]).tolist():
                positions, hashes = _winnow(words, width)
                matches_width = (
                    widths[row_indices_at(positions, words.offsets)] == width
                )
                for rows, columns in _batch_with_context(
                    words, width, positions[matches_width], hashes[matches_width]
                ):
                    bits = _bloom_filter_bits(columns["hash"])
                    yield pa.record_batch(
                        {"item_id": ids.take(rows), "bits": bits, **columns}
                    )

    items_df = benchmark.select("item_id", sanitize_text("text").alias("text"))
    fingerprints_df = map_texts(
        items_df,
        fingerprint_partition,
        f"{_ddl(items_df, 'item_id')}, bits bigint, {_FINGERPRINT_SCHEMA}",
    )
    return (
        fingerprints_df.drop("position")
        .distinct()
        .withColumnsRenamed({"before": "item_before", "after": "item_after"})
    )


def _document_fingerprints(
    docs_df: DataFrame, item_fingerprints_df: DataFrame
) -> DataFrame:
    """Return one `n_words` row per document, plus one row per fingerprint that passes the Bloom filter."""
    n_fingerprints, widths = item_fingerprints_df.agg(
        F.count("*"), F.collect_set("width")
    ).first()
    slots = np.zeros(min(n_fingerprints + 1, MAX_FILTER_SLOTS), np.int64)
    slot_bits = (
        item_fingerprints_df.groupBy(F.pmod("hash", F.lit(len(slots))))
        .agg(F.bit_or("bits"))
        .toArrow()
    )
    slots[slot_bits[0].to_numpy()] = slot_bits[1].to_numpy()
    bloom_filter = docs_df.sparkSession.sparkContext.broadcast(slots)

    def fingerprint_partition(batches):
        for ids, text_hashes, texts in iter_chunks(batches):
            words = TokenizedTexts.of(texts)
            doc_columns = {
                "doc_id": ids,
                "text_hash": text_hashes,
                "n_words": pa.array(words.counts),
            }
            yield pa.record_batch(doc_columns | _null_fingerprint_columns(len(ids)))
            for width in widths:
                positions, hashes = _winnow(words, width)
                bits = _bloom_filter_bits(hashes)
                is_candidate = (
                    bloom_filter.value[hashes % len(bloom_filter.value)] & bits
                ) == bits
                for rows, columns in _batch_with_context(
                    words, width, positions[is_candidate], hashes[is_candidate]
                ):
                    yield pa.record_batch(
                        {
                            name: values.take(rows)
                            for name, values in doc_columns.items()
                        }
                        | columns
                    )

    return map_texts(
        docs_df,
        fingerprint_partition,
        f"{_ddl(docs_df, *_KEYS)}, n_words bigint, {_FINGERPRINT_SCHEMA}",
    )


def _ddl(rows: DataFrame, *names: str) -> str:
    return rows.select(*names).schema.toNullable().toDDL()


def _winnow(words: TokenizedTexts, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the position and hash of each window's leftmost minimum-hash k-gram, where k is ceil(width / 2)."""
    starts = concat_ranges(words.offsets[:-1], np.maximum(words.counts - width + 1, 0))
    if not len(starts):
        return starts, starts
    k = (width + 1) // 2
    kgram_hashes = gram_hashes(words.hashes, k)
    min_positions = (
        starts + sliding_window_view(kgram_hashes, width - k + 1).argmin(axis=1)[starts]
    )
    positions = min_positions[run_starts(min_positions)]
    return positions, kgram_hashes[positions].view(np.int64)


def _batch_with_context(
    words: TokenizedTexts, width: int, positions: np.ndarray, hashes: np.ndarray
) -> Iterator[tuple[np.ndarray, dict]]:
    """Yield batches of (source row indices, fingerprint columns).

    The `before` and `after` columns hold every word that a window containing the fingerprint could cover.
    """
    for batch_start in range(0, len(positions), _BATCH_FINGERPRINTS):
        batch = slice(batch_start, batch_start + _BATCH_FINGERPRINTS)
        starts = positions[batch]
        rows = row_indices_at(starts, words.offsets)
        n_before = np.minimum(starts - words.offsets[rows], width // 2)
        n_after = np.minimum(words.offsets[rows + 1] - starts, width)
        columns = {
            "width": np.full(len(starts), width, np.int32),
            "hash": hashes[batch],
            "position": starts - words.offsets[rows],
            "before": as_lists(
                words.spellings.take(-concat_ranges(1 - starts, n_before)),
                lengths_to_offsets(n_before),
            ),
            "after": as_lists(
                words.spellings.take(concat_ranges(starts, n_after)),
                lengths_to_offsets(n_after),
            ),
        }
        yield rows, columns


def _null_fingerprint_columns(count: int) -> dict[str, pa.Array]:
    context = pa.list_(pa.binary())
    types = {
        "width": pa.int32(),
        "hash": pa.int64(),
        "position": pa.int64(),
        "before": context,
        "after": context,
    }
    return {name: pa.nulls(count, data_type) for name, data_type in types.items()}


def _bloom_filter_bits(hashes: np.ndarray) -> np.ndarray:
    """Return the bitmask (up to six bits) that each fingerprint sets in its Bloom filter slot."""
    mixed = splitmix64(hashes)
    bits = np.zeros(len(hashes), np.uint64)
    for shift in range(0, 36, 6):
        bits |= np.uint64(1) << (mixed >> shift & 63)
    return bits.view(np.int64)


def _common_prefix_length(left_col: str, right_col: str) -> Column:
    """Return the length of the longest common prefix of two word arrays."""
    is_equal = F.zip_with(
        left_col, right_col, lambda left, right: left.eqNullSafe(right)
    )
    return F.array_position(F.array_append(is_equal, False), False) - 1


def _consecutive_runs(positions: Column) -> Column:
    """Collapse a set of positions into sorted [start, end) ranges of consecutive values."""
    next_positions = F.transform(positions, lambda position: position + 1)
    starts = F.array_except(positions, next_positions)
    ends = F.array_except(next_positions, positions)
    return F.arrays_zip(
        F.sort_array(starts).alias("start"), F.sort_array(ends).alias("end")
    )
