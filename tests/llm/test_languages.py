import random
import unicodedata
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from modelvane.llm import jobs, languages
from modelvane.llm.languages import (
    identify_languages,
    filter_known_languages,
    fit_language_profiles,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    assert_clashing_columns_preserved,
    collect_column_by_id,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.support.tables import assert_same_rows

PROFILE_SIZE = 150


def top_ngrams(texts):
    counts = Counter()
    for text in texts:
        normalized = "".join(
            char.lower()[0] if unicodedata.category(char)[0] in "LM" else " "
            for char in text or ""
        )
        for word in (f" {word} " for word in normalized.split()):
            counts.update(
                word[i : i + n] for n in (1, 2, 3) for i in range(len(word) - n + 1)
            )
    del counts[" "]
    return sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))[
        :PROFILE_SIZE
    ]


def brute_force(text, profiles):
    if not any(char.isalpha() for char in text or ""):
        return "und", 0.0
    doc_ngrams = top_ngrams([text])
    distances = {
        lang: sum(
            abs(ngrams.index(ngram) - rank) if ngram in ngrams else PROFILE_SIZE
            for rank, ngram in enumerate(doc_ngrams)
        )
        for lang, ngrams in sorted(profiles.items())
    }
    nearest_lang = min(distances, key=distances.get)
    return nearest_lang, 1 - distances[nearest_lang] / (PROFILE_SIZE * len(doc_ngrams))


@pytest.fixture(scope="module")
def training():
    rng = random.Random(1)
    rows = [
        (None, generate_text(rng, 200, lang), lang)
        for lang in SYLLABLES
        for _ in range(8)
    ]
    return [
        *rows,
        rows[0],
        (1, "zzz qqq " * 500, None),
        (2, None, "de"),
        (3, "123", "xx"),
    ]


@pytest.fixture(scope="module")
def profiles(spark, training):
    return fit_language_profiles(documents(spark, training), size=PROFILE_SIZE)


def test_predictions_and_scores_match_brute_force(spark, training, profiles):
    rng = random.Random(2)
    texts = [
        generate_text(rng, size, lang).title()
        for lang in SYLLABLES
        for size in (1, 3, 20, 500)
    ] + EDGE_CASE_TEXTS * 2
    ngrams_by_lang = {
        lang: top_ngrams(text for _, text, label in training if label == lang)
        for lang in SYLLABLES
    }
    expected_langs, expected_scores = zip(
        *(brute_force(text, ngrams_by_lang) for text in texts)
    )
    result = identify_languages(documents(spark, texts), profiles)
    assert collect_column_by_id(result, "lang_pred") == list(expected_langs)
    assert collect_column_by_id(result, "score") == pytest.approx(expected_scores)


def test_prediction_uses_full_text(spark, profiles):
    rng = random.Random(3)
    text = generate_text(rng, 20_000, "en") + " " + generate_text(rng, 200_000, "ru")
    assert collect_column_by_id(
        identify_languages(documents(spark, [text]), profiles), "lang_pred"
    ) == ["ru"]


def test_held_out_accuracy_without_label_leakage(spark, sample_dir, tmp_path):
    ground_truth = (
        pq.read_table(f"{sample_dir}/documents.parquet").sort_by("doc_id").to_pydict()
    )
    result = jobs.language_predictions(spark, sample_dir)
    held_out = [
        zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in ground_truth["doc_id"]
    ]
    assert collect_column_by_id(result, "held_out") == held_out
    correct = [
        pred == lang
        for pred, lang, is_held_out in zip(
            collect_column_by_id(result, "lang_pred"), ground_truth["lang"], held_out
        )
        if is_held_out
    ]
    assert sum(correct) / len(correct) > 0.97

    corrupted_lang = F.expr("if(crc32(string(doc_id)) % 3 = 1, 'xx', lang)")
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet").withColumn(
        "lang", corrupted_lang
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert_same_rows(jobs.language_predictions(spark, str(tmp_path)), result)


def test_breaks_ties_alphabetically_by_language(spark):
    identical_profiles = fit_language_profiles(
        documents(spark, [(1, "same words", "nn"), (2, "same words", "nb")])
    )
    assert tuple(
        identify_languages(
            documents(spark, ["same words"]), identical_profiles
        ).first()[-2:]
    ) == ("nb", 1.0)


def test_filters_out_unknown_languages(spark, profiles):
    rng = random.Random(4)
    texts = [
        generate_text(rng, 60, "de"),
        "ένα κείμενο σε άγνωστη γλώσσα",
        "4711 !!!",
        None,
        generate_text(rng, 5, "ru"),
    ]
    filtered_df = filter_known_languages(
        with_clashing_columns(documents(spark, texts), "score"), profiles
    )
    assert [
        (row.doc_id, row.score) for row in filtered_df.orderBy("doc_id").collect()
    ] == [(0, "my score"), (4, "my score")]
    assert_clashing_columns_preserved(filtered_df)


def test_handles_empty_inputs(spark, profiles):
    assert identify_languages(documents(spark, []), profiles).count() == 0
    empty_profiles = fit_language_profiles(documents(spark, []))
    assert collect_column_by_id(
        identify_languages(documents(spark, ["words", None]), empty_profiles),
        "lang_pred",
    ) == ["und", "und"]
    assert collect_column_by_id(
        filter_known_languages(documents(spark, ["words", None, "42"]), empty_profiles),
        "text",
    ) == ["words"]


def test_rejects_profiles_too_large_to_broadcast(spark, profiles, monkeypatch):
    monkeypatch.setattr(languages, "MAX_PROFILE_ROWS", PROFILE_SIZE)
    with pytest.raises(ValueError, match="really a language"):
        identify_languages(documents(spark, []), profiles)
