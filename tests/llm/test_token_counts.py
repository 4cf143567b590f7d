import os
import random
import string

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from modelvane.llm import jobs
from modelvane.llm.token_counts import Vocabulary, count_tokens
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_preserved,
    collect_column_by_id,
    documents,
    with_clashing_columns,
)

# Fragments that exercise the pre-tokenization and BPE merge rules.
FRAGMENTS = [
    *"'' \t\n\r\x0b\x1c\x85\xa0　stdmrevlSa0٣½!.é汉😀",
    "'ll",
    "'re",
    "  ",
    "aaa",
    "<|endoftext|>",
    "<|",
]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], jobs.VOCABULARY_FILE)


@pytest.fixture(scope="module")
def vocabulary(path):
    return Vocabulary.load(path)


@pytest.fixture(scope="module")
def library_counts(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda texts: [
        len(tokenizer.encode(text or "", add_special_tokens=False)) for text in texts
    ]


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join) | st.text(),
        min_size=1,
        max_size=6,
    )
)
def test_batch_counts_match_tokenizers_library(vocabulary, library_counts, texts):
    assert vocabulary.count(pa.array(texts)).to_pylist() == library_counts(texts)


def test_counts_tokens_in_edge_case_long_and_duplicate_texts(
    spark, vocabulary, library_counts
):
    rng = random.Random(1)
    long_word = "".join(rng.choices(string.ascii_lowercase, k=300_000))
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_word,
        "a" * 500_001,
        " " * 70_000 + "x",
        "It's long. " * 250_000,
    ]
    assert collect_column_by_id(
        count_tokens(documents(spark, texts), vocabulary), "n_tokens"
    ) == library_counts(texts)


def test_invalid_utf8_bytes_count_as_replacement_characters(
    spark, vocabulary, library_counts
):
    # The 0xFF byte is intentionally invalid UTF-8.
    docs = spark.sql("SELECT 1 AS doc_id, CAST(X'61FF62' AS string) AS text")
    assert collect_column_by_id(
        count_tokens(docs, vocabulary), "n_tokens"
    ) == library_counts(["a�b"])


def test_job_counts_tokens_in_sample_documents(spark, sample_dir, library_counts):
    texts = (
        pq.read_table(f"{sample_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    result = jobs.token_counts(spark, sample_dir)
    expected = library_counts(texts)
    assert collect_column_by_id(result, "n_tokens") == expected
    assert collect_column_by_id(result, "n_bytes") == [
        len(text.encode()) for text in texts
    ]
    assert collect_column_by_id(result, "over_limit") == [
        count > 512 for count in expected
    ]


def test_handles_clashing_columns_and_empty_input(spark, vocabulary):
    counts_df = count_tokens(
        with_clashing_columns(documents(spark, ["hello"]), "n_tokens"), vocabulary
    )
    assert_clashing_columns_preserved(counts_df)
    assert collect_column_by_id(counts_df, "n_tokens") == [1]
    assert count_tokens(documents(spark, []), vocabulary).count() == 0


def test_rejects_non_byte_level_tokenizer(path):
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.load(os.path.join(os.path.dirname(path), "word_bpe_49k.json"))
