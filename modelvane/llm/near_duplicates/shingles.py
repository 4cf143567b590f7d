"""TF-IDF vectors of word shingles, with exact document frequencies over the whole corpus.

Distinct texts are partitioned into shards. Each shard counts its shingles locally and exchanges those counts for
global totals. A shingle is therefore sent once per shard, no matter how many texts contain it, and never with a
document id.

A shingle's weight is its term frequency times `1 + log((1 + N) / (1 + df)) / log(1 + N)`, where N is the number of
distinct texts and df is the number containing the shingle. This inverse document frequency ranges from 1 to 2 for
any corpus size. It halves the weight of boilerplate, whereas an unbounded IDF would also suppress the weight of a
text with thousands of near duplicates, and with it their similarity.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelvane.llm.arrays import (
    as_binary,
    flatten_binary,
    lengths_to_offsets,
    row_indices,
    concat_ranges,
    row_sums,
)
from modelvane.llm.frames import iter_chunks, map_texts
from modelvane.llm.near_duplicates.frequencies import (
    PACKET_SCHEMA,
    ButterflyNetwork,
    decode_totals,
)
from modelvane.llm.near_duplicates.sampling import band_keys
from modelvane.llm.near_duplicates.settings import Similarity
from modelvane.llm.words import TokenizedTexts, gram_hashes

# Number of digests each task caches to drop exact duplicates before the shuffle.
_MAX_SEEN_TEXTS = 200_000

_VECTOR_SCHEMA = pa.schema(
    {
        "digest": pa.binary(),
        "node": pa.int64(),
        "shingles": pa.binary(),
        "weights": pa.binary(),
        "total": pa.float64(),
        "private": pa.float64(),
        "bands": pa.list_(pa.int64()),
    }
)
_VECTOR_DDL = "digest binary, node bigint, shingles binary, weights binary, total double, private double, bands array<bigint>"


def weighted_vectors(
    texts: DataFrame, n_texts: int, n_bytes: int, similarity: Similarity
) -> DataFrame:
    """Build a TF-IDF vector for each distinct (`digest`, `text`) that could have a near duplicate.

    `n_texts` and `n_bytes` are the count and size of the distinct texts. Each vector has an id (`node`), packed
    `shingles` and `weights` ordered rarest first, LSH keys (`bands`), a `total` weight, and the `private` weight of
    shingles unique to that text. Unique shingles are collapsed into one, which does not affect any similarity.
    Texts whose private weight alone keeps them below the threshold are skipped.
    """
    n_shards = max(1, math.ceil(n_bytes / similarity.shard_bytes))
    max_tasks = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    network = ButterflyNetwork.between(n_shards, similarity.fan_out, max_tasks)
    hashed = map_texts(
        texts.select("digest", "text"), _hash_words, "digest binary, words binary"
    )
    sharded = hashed.withColumn(
        "shard", F.pmod(F.xxhash64("digest"), F.lit(n_shards)).cast("int")
    )
    shards = (
        network.dealt(sharded, "shard")
        .dropDuplicates(["shard", "digest"])
        .groupBy("shard")
    )

    def build_packets(table):
        shard = _Shard.of(table, similarity.shingle_words)
        return network.packets(shard.number, shard.hashes, np.bincount(shard.columns))

    def build_vectors(table, replies):
        return _Shard.of(table, similarity.shingle_words).vectors(
            decode_totals(replies), n_texts, similarity
        )

    replies = network.replies(shards.applyInArrow(build_packets, PACKET_SCHEMA))
    return shards.cogroup(replies).applyInArrow(build_vectors, _VECTOR_DDL)


def inverse_document_frequency(frequencies: np.ndarray, n_texts: int) -> np.ndarray:
    return 2 - np.log1p(frequencies) / math.log1p(n_texts)


def _hash_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tokenize texts into 32-bit word hashes, skipping texts without words and duplicates this task has cached."""
    seen = set()
    for digests, texts in iter_chunks(batches):
        if len(seen) > _MAX_SEEN_TEXTS:
            seen.clear()
        unseen = {
            digest: index
            for index, digest in enumerate(digests.to_pylist())
            if digest not in seen
        }
        seen.update(unseen)
        indices = np.fromiter(unseen.values(), np.int64)
        words = TokenizedTexts.of(pc.utf8_lower(texts.take(indices)))
        packed = as_binary(words.hashes.astype(np.uint32), words.offsets)
        yield pa.record_batch(
            {"digest": digests.take(indices), "words": packed}
        ).filter(words.counts > 0)


@dataclass(frozen=True)
class _Shard:
    """A shard's term frequencies as a CSR sparse matrix, with one row per text and one column per shingle hash."""

    number: int
    digests: list[bytes]
    hashes: np.ndarray
    offsets: np.ndarray
    columns: np.ndarray
    repeats: np.ndarray

    @classmethod
    def of(cls, shard: pa.Table, shingle_words: int) -> _Shard:
        shard = shard.sort_by("digest")
        words, offsets = flatten_binary(shard["words"], np.uint32)
        # Pad short texts to the length of one shingle.
        padded_offsets = lengths_to_offsets(np.maximum(np.diff(offsets), shingle_words))
        padded = np.zeros(padded_offsets[-1], np.uint32)
        padded[concat_ranges(padded_offsets[:-1], np.diff(offsets))] = words
        n_shingles = np.diff(padded_offsets) - shingle_words + 1
        shingles = gram_hashes(padded, shingle_words)[
            concat_ranges(padded_offsets[:-1], n_shingles)
        ]

        hashes, columns = np.unique(shingles, return_inverse=True)
        cells, term_counts = np.unique(
            row_indices(lengths_to_offsets(n_shingles)) << 32 | columns,
            return_counts=True,
        )
        cell_offsets = np.searchsorted(cells, np.arange(len(offsets)) << 32)
        digests = shard["digest"].to_pylist()
        return cls(
            shard["shard"][0].as_py(),
            digests,
            hashes,
            cell_offsets,
            cells & (2**32 - 1),
            term_counts,
        )

    def vectors(
        self, frequencies: np.ndarray, n_texts: int, similarity: Similarity
    ) -> pa.Table:
        """Build this shard's `weighted_vectors` rows from document `frequencies` aligned with `hashes`."""
        weights = (
            self.repeats
            * inverse_document_frequency(frequencies, n_texts)[self.columns]
        ).astype(np.float32)
        is_unique = (frequencies == 1)[self.columns]
        totals = row_sums(weights, self.offsets, np.float64)
        unique_totals = row_sums(weights * is_unique, self.offsets, np.float64)
        rows = []
        for i, (start, stop) in enumerate(pairwise(self.offsets)):
            if totals[i] - unique_totals[i] < similarity.least * totals[i]:
                continue
            columns = self.columns[start:stop]
            text_weights = weights[start:stop]
            keep_mask = ~is_unique[start:stop]
            if unique_totals[i]:
                placeholder_index = keep_mask.argmin()
                text_weights[placeholder_index], keep_mask[placeholder_index] = (
                    unique_totals[i],
                    True,
                )
            order = np.flatnonzero(keep_mask)[
                np.argsort(frequencies[columns[keep_mask]], kind="stable")
            ]
            vector = self.hashes[columns[order]], text_weights[order]
            bands = band_keys(*vector, similarity.bands, similarity.band_samples)
            packed = (values.tobytes() for values in vector)
            rows.append(
                (
                    self.digests[i],
                    self.number << 32 | i,
                    *packed,
                    totals[i],
                    unique_totals[i],
                    bands,
                )
            )
        return pa.Table.from_pylist(
            [dict(zip(_VECTOR_SCHEMA.names, row)) for row in rows], _VECTOR_SCHEMA
        )
