import random
from itertools import groupby

import pytest

from modelvane.llm import decontamination
from modelvane.llm.decontamination import drop_contaminated, find_contamination
from modelvane.operators.joins import BROADCAST_THRESHOLD_CONF
from modelvane.session import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_preserved,
    collect_column_by_id,
    documents,
    generate_text,
    with_clashing_columns,
    tokenize_words,
)
from tests.support.tables import assert_same_rows


def benchmark(spark, items):
    return create_small_df(spark, items, "item_id bigint, text string")


def brute_force(doc_id, text, items, window):
    words = tokenize_words(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = tokenize_words(item)
        ngram_size = min(window, len(item))
        ngrams = {
            tuple(item[start : start + ngram_size])
            for start in range(len(item) - ngram_size + 1)
        } - {()}
        for start in range(len(words)):
            if tuple(words[start : start + ngram_size]) in ngrams:
                matched_positions.update(range(start, start + ngram_size))
                matched_ids.add(item_id)
    runs = [
        list(run)
        for is_match, run in groupby(range(len(words)), matched_positions.__contains__)
        if is_match
    ]
    spans = [{"start": run[0], "end": run[-1] + 1} for run in runs]
    return {
        "doc_id": doc_id,
        "n_words": len(words),
        "spans": spans,
        "item_ids": sorted(matched_ids - {None}),
    }


@pytest.mark.parametrize(
    ("window", "is_large"), [(10, False), (10, True), (7, False), (1, False)]
)
def test_matches_brute_force_on_repetitive_and_near_matching_texts(
    spark, setting, monkeypatch, window, is_large
):
    def generate_repetitive_text(n_words):
        return "".join(rng.choice(["a ", "A, ", "é\n", "É-"]) for _ in range(n_words))

    rng = random.Random(window)
    items = [
        *enumerate(
            generate_repetitive_text(size) for size in (4, 5, 6, 8, 9, 10, 11, 40, 200)
        )
    ]
    items += [
        (20, "a " * 30),
        (21, "X"),
        (22, "one, two"),
        (23, None),
        (24, "?!"),
        (None, "12345"),
    ]
    items += [items[6], (30, items[6][1])]
    rows = [
        *enumerate(
            [
                *(generate_repetitive_text(rng.randint(0, 300)) for _ in range(60)),
                "a " * 50,
                *EDGE_CASE_TEXTS,
            ]
        )
    ]
    rows += [(None, items[7][1]), (None, "clean"), rows[0], (1, items[6][1])]
    if is_large:
        setting(BROADCAST_THRESHOLD_CONF, "-1")
        monkeypatch.setattr(decontamination, "MAX_FILTER_SLOTS", 1)
    result_df = find_contamination(
        documents(spark, rows), benchmark(spark, items), window=window
    )
    assert_same_rows(result_df, [brute_force(*row, items, window) for row in rows])


def test_detects_every_full_window_and_ignores_shorter_overlaps(spark):
    item_words = [f"w{i}" for i in range(60)]
    texts = [
        f"before {' '.join(item_words[start : start + size])} after"
        for size in (10, 9)
        for start in range(51)
    ]
    spans = collect_column_by_id(
        find_contamination(
            documents(spark, texts, 1), benchmark(spark, [(1, " ".join(item_words))])
        ),
        "spans",
    )
    assert spans == [[{"start": 1, "end": 11}]] * 51 + [[]] * 51


def test_windows_do_not_cross_document_or_item_boundaries(spark):
    halves = ["a b c d e f", "g h i j k l"]
    single_item_df = benchmark(spark, [(1, " ".join(halves))])
    assert collect_column_by_id(
        find_contamination(documents(spark, halves, 1), single_item_df), "spans"
    ) == [[], []]
    split_items_df = benchmark(
        spark, [(1, "z z z z " + halves[0]), (2, halves[1] + " z z z z")]
    ).coalesce(1)
    assert collect_column_by_id(
        find_contamination(documents(spark, [" ".join(halves)]), split_items_df),
        "spans",
    ) == [[]]


def test_handles_very_long_texts(spark):
    rng = random.Random(1)
    item_text = generate_text(rng, 12, "de")
    docs_df = documents(
        spark, [f"{generate_text(rng, 400_000)} {item_text}", "la " * 100_000]
    )
    spans = collect_column_by_id(
        find_contamination(
            docs_df, benchmark(spark, [(1, item_text), (2, "la " * 15)])
        ),
        "spans",
    )
    assert spans == [
        [{"start": 400_000, "end": 400_012}],
        [{"start": 0, "end": 100_000}],
    ]


def test_drops_only_contaminated_rows(spark):
    rows = [
        (1, "the secret answer"),
        (1, "clean"),
        (None, "Secret; ANSWER"),
        (None, None),
        *[(2, "secret")] * 2,
    ]
    items_df = with_clashing_columns(
        benchmark(spark, [(1, "secret answer")]), "doc_id", "hash"
    )
    cleaned_df = drop_contaminated(
        with_clashing_columns(documents(spark, rows)), items_df
    )
    assert_same_rows(
        cleaned_df.select("doc_id", "text"),
        documents(spark, [rows[1], *rows[3:]]).select("doc_id", "text"),
    )
    assert_clashing_columns_preserved(cleaned_df)


def test_handles_empty_tables(spark):
    assert (
        find_contamination(documents(spark, []), benchmark(spark, [(1, "a")])).count()
        == 0
    )
    assert tuple(
        find_contamination(documents(spark, ["a b"]), benchmark(spark, [])).first()
    ) == (0, 2, [], [])
