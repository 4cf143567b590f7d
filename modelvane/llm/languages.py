"""Language identification using rank-order profiles (Cavnar and Trenkle 1994).

A profile lists the top character n-grams of a language or document in descending order of frequency.
Each document is assigned the language whose profile has the smallest out-of-place distance to its own.

N-grams are one to three characters long and are extracted from lowercased words padded with a space on each
side. Frequency ties are broken by length, then by code point, both ascending.
"""

from __future__ import annotations

import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, islice, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from modelvane.functions.values import ColumnOrName, column
from modelvane.llm.arrays import (
    code_points,
    lengths_to_offsets,
    map_code_points,
    concat_ranges,
    run_starts,
)
from modelvane.llm.frames import (
    iter_chunks,
    map_texts,
    pack_columns,
    chunked_arrow_udf,
    unpack_columns,
    sanitize_text,
    with_struct_fields,
)

UNDETERMINED = "und"

PROFILE_SIZE = 400

# Below this score, most of a text's n-grams do not match any profile.
MIN_SCORE = 0.25

# Profiles are broadcast, so their size is capped. This limit is enough for 2,500 languages.
MAX_PROFILE_ROWS = 1_000_000

# Number of text chunks that a task pre-aggregates before emitting partial counts.
_CHUNKS_PER_AGGREGATION = 32

_LETTER = r"\p{L}"

_BITS, _BLANK = 21, ord(" ")
_CHARACTER_MASK = 2**_BITS - 1


def fit_language_profiles(
    docs: DataFrame,
    *,
    text_col: ColumnOrName = "text",
    lang_col: ColumnOrName = "lang",
    size: int = PROFILE_SIZE,
) -> DataFrame:
    """Return the `size` most frequent n-grams per language as `lang`, zero-based `rank` and `gram`.

    `gram` packs the code points into one integer, 21 bits each. Rows with no language or no letters contribute
    nothing, and duplicate rows are counted. Tasks pre-aggregate counts and select their top n-grams before
    the respective shuffles, so skew toward one language is safe.
    """
    labeled_df = docs.select(
        column(lang_col).cast("string").alias("lang"),
        sanitize_text(text_col).alias("text"),
    )
    counts_df = map_texts(
        labeled_df.where("lang IS NOT NULL"),
        _count_by_language,
        "lang string, gram bigint, n bigint",
    )
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    ranked_df = (
        counts_df.groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
        .withColumn("rank", rank)
    )
    return ranked_df.where(F.col("rank") <= size).selectExpr(
        "lang", "rank - 1 AS rank", "gram"
    )


def identify_languages(
    docs: DataFrame, profiles: DataFrame, *, text_col: ColumnOrName = "text"
) -> DataFrame:
    """Add `lang_pred`, the language of the nearest profile, and its `score`, based only on the text.

    The score is 1 minus the out-of-place distance normalized by its maximum. Ties are broken by language name,
    ascending. Texts that are null or have no letters get 'und' and score 0, as do all texts when `profiles`
    is empty. Requires no shuffle and preserves duplicate rows.
    """
    return _with_language_prediction(docs, _ProfileIndex.collect(profiles), text_col)


def filter_known_languages(
    docs: DataFrame,
    profiles: DataFrame,
    *,
    text_col: ColumnOrName = "text",
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Return the unmodified rows whose text contains a letter and scores at least `min_score` against a profile.

    If `profiles` is empty, texts cannot be scored, so every row whose text contains a letter is kept.
    """
    profile_index = _ProfileIndex.collect(profiles)
    if not profile_index.size:
        return docs.where(sanitize_text(text_col).rlike(_LETTER))
    scored_df = _with_language_prediction(
        pack_columns(docs, text=column(text_col)), profile_index, "text"
    )
    return unpack_columns(
        scored_df.where(
            (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
        )
    )


def _with_language_prediction(
    docs: DataFrame, profile_index: _ProfileIndex, text_col: ColumnOrName
) -> DataFrame:
    return with_struct_fields(
        docs,
        chunked_arrow_udf(profile_index.identify, "lang_pred string, score double")(
            sanitize_text(text_col)
        ),
    )


@dataclass(frozen=True)
class _ProfileIndex:
    """Inverted index of the profiles. For each of `grams`, `offsets` delimits its `languages` and `ranks` entries."""

    names: np.ndarray
    grams: pd.Index
    offsets: np.ndarray
    languages: np.ndarray
    ranks: np.ndarray
    size: int

    @classmethod
    def collect(cls, profiles: DataFrame) -> _ProfileIndex:
        table = (
            profiles.select("lang", "rank", "gram")
            .limit(MAX_PROFILE_ROWS + 1)
            .toArrow()
        )
        if table.num_rows > MAX_PROFILE_ROWS:
            raise ValueError(
                f"profiles of more than {MAX_PROFILE_ROWS} n-grams; is the label really a language?"
            )
        labels, ranks, grams = (
            values.to_numpy() for values in table.sort_by("gram").columns
        )
        names, language_ids = np.unique(labels, return_inverse=True)
        unique_grams, counts = np.unique(grams, return_counts=True)
        return cls(
            names,
            pd.Index(unique_grams),
            lengths_to_offsets(counts),
            language_ids,
            ranks,
            int(ranks.max(initial=-1)) + 1,
        )

    def identify(self, texts: pa.Array) -> pa.Array:
        trigrams, offsets = _trigrams(texts)
        letter_mask = pc.match_substring_regex(texts, _LETTER).to_pylist()
        predictions = [
            self._nearest(trigrams[start:stop]) if has_letter else (UNDETERMINED, 0.0)
            for (start, stop), has_letter in zip(pairwise(offsets), letter_mask)
        ]
        return pa.array(
            predictions, pa.struct({"lang_pred": pa.string(), "score": pa.float64()})
        )

    def _nearest(self, trigrams: np.ndarray) -> tuple[str, float]:
        grams, counts = _gram_counts(trigrams)
        doc_profile = grams[np.argsort(-counts, kind="stable")[: self.size]]
        if not len(doc_profile):
            return UNDETERMINED, 0.0
        gram_indices = self.grams.get_indexer(doc_profile)
        doc_ranks = np.flatnonzero(gram_indices >= 0)
        starts = self.offsets[gram_indices[doc_ranks]]
        lengths = self.offsets[gram_indices[doc_ranks] + 1] - starts
        entries = concat_ranges(starts, lengths)
        # A missing n-gram has the maximum distance, the profile size. A match scores that minus its rank difference.
        gram_scores = self.size - np.abs(
            self.ranks[entries] - np.repeat(doc_ranks, lengths)
        )
        scores = np.bincount(self.languages[entries], gram_scores, len(self.names)) / (
            self.size * len(doc_profile)
        )
        return self.names[scores.argmax()], float(scores.max())


def _count_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    chunks = iter_chunks(batches)
    for first_chunk in chunks:
        counts_by_lang = defaultdict(list)
        for labels, texts in chain(
            [first_chunk], islice(chunks, _CHUNKS_PER_AGGREGATION - 1)
        ):
            for lang in labels.unique():
                counts_by_lang[lang].append(
                    _gram_counts(_trigrams(texts.filter(pc.equal(labels, lang)))[0])
                )
        for lang, partial_counts in counts_by_lang.items():
            grams, counts = map(np.concatenate, zip(*partial_counts))
            unique_grams, gram_indices = np.unique(grams, return_inverse=True)
            totals = np.bincount(gram_indices, counts).astype(np.int64)
            yield pa.record_batch(
                {
                    "lang": pa.repeat(lang, len(unique_grams)),
                    "gram": unique_grams,
                    "n": totals,
                }
            )


def _normalize_character(character: str) -> int:
    return (
        ord(character.lower()[0])
        if unicodedata.category(character)[0] in "LM"
        else _BLANK
    )


def _trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Pad each text with a space on both sides and return the packed trigram at each position, plus row offsets."""
    space, separator = (pa.scalar(text, texts.type) for text in (" ", ""))
    points, offsets = code_points(
        pc.binary_join_element_wise(space, texts, space, separator)
    )
    symbols = np.append(
        map_code_points(points, _normalize_character, np.int64), [_BLANK, _BLANK]
    )
    return symbols[:-2] << 2 * _BITS | symbols[1:-1] << _BITS | symbols[2:], offsets


def _gram_counts(trigrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct n-grams and their counts. Unigrams and bigrams are derived from trigram prefixes."""
    unique_trigrams, trigram_counts = np.unique(trigrams, return_counts=True)
    bigrams, bigram_counts = _prefix_gram_counts(unique_trigrams, trigram_counts)
    unigrams, unigram_counts = _prefix_gram_counts(bigrams, bigram_counts)
    in_word = [
        unigrams != _BLANK,
        bigrams != (_BLANK << _BITS | _BLANK),
        (unique_trigrams >> _BITS & _CHARACTER_MASK) != _BLANK,
    ]
    mask = np.concatenate(in_word)
    return (
        np.concatenate([unigrams, bigrams, unique_trigrams])[mask],
        np.concatenate([unigram_counts, bigram_counts, trigram_counts])[mask],
    )


def _prefix_gram_counts(
    grams: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    group_starts = run_starts(grams >> _BITS)
    return grams[group_starts] >> _BITS, np.add.reduceat(counts, group_starts)
