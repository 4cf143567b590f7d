import random

import pytest

from modelvane.llm.jobs import URL_RULES
from modelvane.llm.url_filter import apply_url_rules
from modelvane.session import create_small_df
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    collect_column_by_id,
    with_clashing_columns,
)


def pages(spark, urls):
    return create_small_df(spark, enumerate(urls), "doc_id bigint, url string")


def create_rules_df(spark, rules):
    return create_small_df(spark, rules, "host string, path string, verdict string")


def test_url_parsing_and_rule_precedence(spark):
    expected = {
        "https://WWW.Example.com/en/1?x=/y#z": (
            "www.example.com",
            "/en/1",
            "www.example.com/en/",
            "allow",
        ),
        "http://a.www.example.com/en/": (
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://m.example.com/en/a/b": (
            "m.example.com",
            "/en/a/b",
            "example.com/en/",
            "block",
        ),
        "http://myexample.com/en/": ("myexample.com", "/en/", "com/", "allow"),
        "http://example.com/en": ("example.com", "/en", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://example.com?/en/": ("example.com", "", None, "block"),
        "://É.net/es/a\nb": ("É.net", "/es/a\nb", "net/es/", "block"),
        "example.com/en/": ("", "", None, "block"),
        "": ("", "", None, "block"),
        None: ("", "", None, "block"),
    }
    verdicts_df = apply_url_rules(
        pages(spark, [*expected, *expected]),
        create_rules_df(spark, URL_RULES),
        default="block",
    )
    assert [tuple(row[2:]) for row in verdicts_df.orderBy("doc_id").collect()] == [
        *expected.values()
    ] * 2


@pytest.mark.parametrize("max_trie_bytes", [2**20, 2_000])
def test_single_and_multiple_tries_match_brute_force(spark, max_trie_bytes):
    def generate_host_and_path(min_labels):
        host = ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(min_labels, 3)))
        return host, "/"[: rng.randint(min_labels, 9)] and "/" + "".join(
            rng.choices("xy/", k=rng.randint(0, 4))
        )

    def brute_force(host, path):
        matching_rules = [
            (len(rule_host + rule_path), verdict, rule_host + rule_path)
            for rule_host, rule_path, verdict in rules
            if (not rule_host or f".{host}".endswith(f".{rule_host}"))
            and path.startswith(rule_path)
        ]
        return max(matching_rules, default=(0, "allow", None))[1:]

    rng = random.Random(1)
    rules = [
        (*generate_host_and_path(0), rng.choice(["allow", "block"])) for _ in range(120)
    ]
    url_parts = [generate_host_and_path(1) for _ in range(600)]
    pages_df = pages(spark, [f"http://{host}{path}" for host, path in url_parts])
    verdicts_df = apply_url_rules(
        pages_df, create_rules_df(spark, rules), max_trie_bytes=max_trie_bytes
    )
    assert list(
        zip(
            collect_column_by_id(verdicts_df, "verdict"),
            collect_column_by_id(verdicts_df, "rule"),
        )
    ) == [brute_force(*parts) for parts in url_parts]


def test_handles_edge_case_rules_and_long_url(spark):
    rules = [
        ("A.org", None, "allow"),
        ("a.org", "", "block"),
        (None, "/private", "block"),
        ("org", "/", "maybe"),
    ]
    urls = ["http://a.org", "http://b.org/private-notes", "http://b.org/"]
    urls.append(f"http://{'x.' * 500_000}a.org{'/y' * 500_000}")
    verdicts_df = apply_url_rules(pages(spark, urls), create_rules_df(spark, rules))
    assert collect_column_by_id(verdicts_df, "verdict") == [
        "block",
        "block",
        "allow",
        "block",
    ]


def test_handles_clashing_columns_and_empty_inputs(spark):
    verdicts_df = apply_url_rules(
        with_clashing_columns(pages(spark, ["http://a.com/"]), "HOST", "verdict"),
        create_rules_df(spark, []),
    )
    assert_clashing_columns_preserved(verdicts_df)
    assert tuple(verdicts_df.select("host", "rule", "verdict").first()) == (
        "a.com",
        None,
        "allow",
    )
    assert (
        apply_url_rules(pages(spark, []), create_rules_df(spark, URL_RULES)).count()
        == 0
    )
