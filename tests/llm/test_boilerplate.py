import pytest

from modelvane.llm.boilerplate import find_boilerplate, remove_boilerplate
from modelvane.llm.url_filter import url_host
from modelvane.operators.joins import BROADCAST_THRESHOLD_CONF
from modelvane.session import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_preserved,
    collect_column_by_id,
    documents,
    with_clashing_columns,
)


def site(name, texts, first_id=0):
    return [(first_id + i, text, "en", name) for i, text in enumerate(texts)]


@pytest.mark.parametrize("broadcast_bytes", ["1000000", "-1"])
def test_removes_line_only_from_sites_where_it_is_frequent(
    spark, setting, broadcast_bytes
):
    setting(BROADCAST_THRESHOLD_CONF, broadcast_bytes)
    shop_texts = [f" Sign in\r\nitem {i}\n\nSign in\n" for i in range(300)]
    blog_texts = [f"post {i}" + "\nSign in" * (i < 6) for i in range(30)]
    null_site_texts = [f"Home\nnote {i}" for i in range(5)]
    docs_df = documents(
        spark,
        site("shop", shop_texts)
        + site("blog", blog_texts, 300)
        + site(None, null_site_texts, 330),
    )
    cleaned_df = remove_boilerplate(docs_df, max_ratio=0.25)
    assert collect_column_by_id(cleaned_df, "text") == [
        f"item {n}\n\n" for n in range(300)
    ] + blog_texts + [f"note {n}" for n in range(5)]
    assert (
        collect_column_by_id(cleaned_df, "n_dropped") == [2] * 300 + [0] * 30 + [1] * 5
    )


def test_counts_each_page_once_and_keeps_lines_at_max_ratio(spark):
    texts = ["chorus\n" * 50 + "half\nmost", "half\nmost", "most", None]
    boilerplate = find_boilerplate(
        documents(spark, texts), max_ratio=0.5, min_pages=2
    ).collect()
    assert [(row.site, row.n_pages, row.ratio) for row in boilerplate] == [
        ("web", 3, 0.75)
    ]


def test_preserves_small_site_with_edge_case_texts(spark):
    cleaned_df = remove_boilerplate(documents(spark, EDGE_CASE_TEXTS * 4))
    assert collect_column_by_id(cleaned_df, "text") == EDGE_CASE_TEXTS * 4
    assert collect_column_by_id(cleaned_df, "n_lines")[:4] == [0, 1, 1, 4]


def test_removes_all_lines_from_long_duplicate_documents(spark):
    text = "\n".join(map(str, range(60_000)))
    cleaned_df = remove_boilerplate(
        documents(spark, [(None, text)] * 4 + [(1, text + "\nthe end")])
    )
    assert collect_column_by_id(cleaned_df, "text") == ["the end", "", "", "", ""]


def test_groups_pages_by_url_host(spark):
    rows = [
        (
            n,
            f"http://{'A.org' if n < 3 else 'a.org' if n < 5 else 'b.org'}/{n}",
            f"menu\n{n}",
        )
        for n in range(6)
    ]
    pages_df = create_small_df(spark, rows, "doc_id bigint, url string, body string")
    assert collect_column_by_id(
        remove_boilerplate(pages_df, site_col=url_host("url"), text_col="body"), "body"
    ) == [*"01234", "menu\n5"]


def test_handles_clashing_columns_and_empty_tables(spark):
    cleaned_df = remove_boilerplate(
        with_clashing_columns(documents(spark, ["menu"] * 5), "n_lines")
    )
    assert_clashing_columns_preserved(cleaned_df)
    assert collect_column_by_id(cleaned_df, "n_lines") == [1] * 5
    assert remove_boilerplate(documents(spark, [])).count() == 0
