import random
from os.path import commonprefix

import pytest

from modelvane.llm.fingerprints import (
    BASES,
    PRIMES,
    common_extension,
    compare_texts,
    fingerprint,
    span_fingerprint,
)
from modelvane.session import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_column_by_id,
    documents,
    generate_text,
)

PAIRS_SCHEMA = "doc_id bigint, a string, b string, i int, j int"


def brute_force(text):
    def polynomial_hash(base, prime):
        return (
            sum(ord(char) * pow(base, i, prime) for i, char in enumerate(text)) % prime
        )

    return "".join(
        f"{value:08x}" for value in (len(text), *map(polynomial_hash, BASES, PRIMES))
    )


@pytest.fixture(scope="module")
def cases():
    """Generate pairs of texts and offsets, using a tiny alphabet so long matching spans are common."""
    rng = random.Random(1)
    texts = [
        "".join(rng.choices("aaaaaa😀\x00", k=rng.randint(0, 40))) for _ in range(150)
    ] + EDGE_CASE_TEXTS
    positions = [None, -3, 1_000, *range(30)]
    random_cases = [
        (rng.choice(texts), text, *rng.choices(positions, k=2)) for text in texts
    ]
    return random_cases + [(text, text, 0, 0) for text in texts]


def values(spark, cases, expression):
    df = create_small_df(
        spark, [(doc_id, *case) for doc_id, case in enumerate(cases)], PAIRS_SCHEMA
    )
    return collect_column_by_id(df.withColumn("result", expression), "result")


def cleaned(cases):
    return [(a or "", b or "", max(i or 0, 0), max(j or 0, 0)) for a, b, i, j in cases]


def test_fingerprint_matches_polynomial_hash(spark, cases):
    assert values(spark, cases, fingerprint("b")) == [
        brute_force(b) for _, b, _, _ in cleaned(cases)
    ]


def test_span_fingerprint_matches_substring_fingerprint(spark, cases):
    expected = [brute_force(b[i : i + j]) for _, b, i, j in cleaned(cases)]
    assert values(spark, cases, span_fingerprint("b", "i", "j")) == expected


def test_common_extension_matches_brute_force(spark, cases):
    expected = [len(commonprefix([a[i:], b[j:]])) for a, b, i, j in cleaned(cases)]
    assert values(spark, cases, common_extension("a", "i", "b", "j")) == expected


def test_compare_texts_matches_brute_force(spark, cases):
    for (a, b, _, _), result in zip(
        cleaned(cases), values(spark, cases, compare_texts("a", "b"))
    ):
        prefix = len(commonprefix([a, b]))
        suffix = len(commonprefix([a[prefix:][::-1], b[prefix:][::-1]]))
        similarity = (prefix + suffix) / max(len(a), len(b)) if a or b else 1
        assert tuple(result.values()) == (
            brute_force(a),
            brute_force(b),
            prefix,
            suffix,
            pytest.approx(similarity),
        )
        assert (result["likeness"] == 1) == (a == b)


def test_locates_single_character_change_in_long_text(spark):
    text = generate_text(random.Random(2), 400_000, "ru")
    (result,) = values(
        spark,
        [(text, text[:2_000_000] + "!" + text[2_000_001:], 0, 0)],
        compare_texts("a", "b"),
    )
    assert (result["common_prefix"], result["common_suffix"]) == (
        2_000_000,
        len(text) - 2_000_001,
    )
    assert result["fingerprint"] != result["other_fingerprint"]


def test_handles_empty_input(spark):
    assert (
        documents(spark, [])
        .select(fingerprint("text"), compare_texts("text", "lang"))
        .collect()
        == []
    )
