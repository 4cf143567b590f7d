import random
import re

import pyarrow as pa
import pytest

from modelvane.llm import jobs
from modelvane.llm.license_automata import Automaton
from modelvane.llm.license_templates import GRANTS, MENTIONS
from modelvane.llm.licenses import license_score, scan_licenses
from modelvane.llm.words import TokenizedTexts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_preserved,
    collect_column_by_id,
    documents,
    with_clashing_columns,
    tokenize_words,
)

APACHE_HEADER = """
 * Licensed under the Apache License, Version 2.0 (the "License");
 * you may not use this file except in compliance with the License.
 * You may obtain a copy of the License at
 *     https://www.apache.org/licenses/LICENSE-2.0
"""

LGPL_HEADER = """# This library is free software; you can redistribute it and/or
# modify it under the terms of the GNU Lesser General Public
# License as published by the Free Software Foundation; either
# version 2.1 of the License, or (at your option) any later version."""


def labels(spark, texts):
    return [
        {match["label"] for match in matches}
        for matches in collect_column_by_id(
            scan_licenses(documents(spark, texts)), "licenses"
        )
    ]


def render_license_template(template, include_optional):
    """Render text that matches the template, using a placeholder copyright holder."""
    optional_pattern = re.compile(
        "<<beginOptional>>((?:(?!<<beginOptional>>).)*?)<<endOptional>>", re.DOTALL
    )
    while optional_pattern.search(template):
        template = optional_pattern.sub(r" \1 " if include_optional else " ", template)
    template = re.sub(
        r'<<var[^>]*match="\.\{(\d+),\d+\}">>',
        lambda match: " Jo Doe Ltd " * int(match[1]),
        template,
    )
    return re.sub(r'<<var[^>]*match="([^|"]*)[^>]*>>', r" \1 ", template)


def test_labels_and_scores_real_license_headers(spark):
    texts = [
        APACHE_HEADER,
        LGPL_HEADER,
        "Licensed under CC BY-NC-SA 4.0.",
        "We prefer the MIT license.",
        "none",
    ]
    expected = [
        {"apache", "apache-2.0"},
        {"lgpl-2.1"},
        {"cc-by", "cc-by-nc", "cc-by-nc-sa"},
        {"mit"},
        set(),
    ]
    assert labels(spark, texts) == expected
    scored_df = scan_licenses(documents(spark, texts)).withColumn(
        "score", license_score()
    )
    assert collect_column_by_id(scored_df, "score") == [1, 1, 0.2, 0.1, 0]


def test_templates_match_variants_but_not_altered_required_text(spark):
    full, minimal = (
        [render_license_template(template, include_optional) for _, template in GRANTS]
        for include_optional in (True, False)
    )
    altered = [
        " ".join([*tokenize_words(text)[:-1], "never", tokenize_words(text)[-1]])
        for text in minimal
    ]
    for (label, _), *label_sets in zip(
        GRANTS, labels(spark, full), labels(spark, minimal), labels(spark, altered)
    ):
        assert [label in label_set for label_set in label_sets] == [
            True,
            True,
            False,
        ], label


@pytest.mark.parametrize("seed", range(40))
def test_automaton_matches_equivalent_regex(seed):
    def generate_fragment(depth):
        kind = rng.choice(
            ["word", "word", "any", "choice", "optional"][: 5 - (depth > 1)]
        )
        word = rng.choice("ab")
        if kind == "optional":
            markup, pattern = zip(
                generate_fragment(depth + 1), generate_fragment(depth + 1)
            )
            return (
                f"<<beginOptional>> {' '.join(markup)} <<endOptional>>",
                f"(?:{''.join(pattern)})?",
            )
        var_fragments = {
            "any": ('<<var;match=".{1,3}">>', ".{1,3}"),
            "choice": ('<<var;match="c|a b|">>', "(?:c|ab|)"),
        }
        return var_fragments.get(kind, (word, word))

    rng = random.Random(seed)
    markup, pattern = zip(
        ("c", "c"), *(generate_fragment(0) for _ in range(5)), ("a", "a")
    )
    automaton, pattern = Automaton.compile(" ".join(markup)), re.compile(
        "".join(pattern)
    )
    texts = ["".join(rng.choices("abc", k=rng.randint(0, 12))) for _ in range(200)]
    words = TokenizedTexts.of(pa.array(map(" ".join, texts)))
    matches = automaton.search(words)
    for text, doc_start, doc_end in zip(texts, words.offsets, words.offsets[1:]):
        doc_matches = matches[
            (matches["start"] >= doc_start) & (matches["start"] < doc_end)
        ]
        assert bool(len(doc_matches)) == bool(pattern.search(text))
        assert all(
            end <= doc_end
            and pattern.fullmatch(text[start - doc_start : end - doc_start])
            for start, end, _ in doc_matches
        )


def test_job_counts_every_mention(spark, tmp_path):
    rng = random.Random(1)
    parts = [
        "cc",
        "BY",
        "cc-by",
        "MIT",
        "license",
        "Apache License",
        "GNU General Public",
        "licenseé",
        "x",
    ]
    texts = [" ".join(rng.choices(parts, k=rng.randint(0, 25))) for _ in range(100)]
    texts += [*EDGE_CASE_TEXTS, texts[0], "word " * 400_000 + "mit license"]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    for text, row in zip(
        texts,
        jobs.license_labels(spark, str(tmp_path)).orderBy("doc_id").collect(),
        strict=True,
    ):
        words, phrases = tokenize_words(text), [
            (label, tokenize_words(phrase)) for label, phrase in MENTIONS
        ]
        starts = range(len(words))
        mentions = {
            i: label
            for label, phrase in phrases
            for i in starts
            if words[i : i + len(phrase)] == phrase
        }
        offset_bounds = min(mentions, default=None), max(mentions, default=None)
        assert tuple(row[1:6]) == (
            len(words),
            len(mentions),
            *offset_bounds,
            ",".join(sorted(set(mentions.values()))),
        )
        assert set(mentions.values()) <= set(row.labels.split(",")) and (
            0 < row.score <= 1
        ) == bool(row.labels)


@pytest.mark.parametrize(
    "template",
    [
        "",
        "a <<beginOptional>> b",
        "a <<endOptional>>",
        "a <<other>>",
        '<<var;match=".{1,2}">> a',
        "<<beginOptional>>a<<endOptional>>",
    ],
)
def test_rejects_invalid_templates(template):
    with pytest.raises(ValueError, match="markup|closed|begin with wording"):
        Automaton.compile(template)


def test_handles_clashing_columns_and_empty_input(spark):
    scanned_df = scan_licenses(
        with_clashing_columns(documents(spark, ["the MIT License"]), "licenses")
    )
    assert_clashing_columns_preserved(scanned_df)
    assert collect_column_by_id(scanned_df, "licenses") == [
        [{"label": "mit", "start": 1, "end": 3, "n_wording": 2}]
    ]
    assert scan_licenses(documents(spark, [])).count() == 0
