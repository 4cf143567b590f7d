"""Test the LLM jobs against sample, edge-case and empty tables."""

import random
import re
import runpy
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest

from modelvane.cli import main
from modelvane.llm import jobs
from modelvane.llm.frames import BATCH_BYTES, BATCH_SETTING, configure_arrow_batch_size
from modelvane.plans import equivalent_sql, get_module_jobs
from modelvane.session import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    get_executed_plan,
    generate_text,
    with_clashing_columns,
)
from tests.support.tables import assert_same_rows

JOBS = get_module_jobs(jobs)
OUTPUT_NAMES = """n_bytes n_tokens over_limit held_out lang_pred score n_words n_hit spans item_ids pseudonyms kinds
    host path rule verdict target taken licenses mentions labels class_id class_size n_lines n_dropped""".split()


@pytest.fixture(scope="module")
def corpus_dirs(spark, sample_dir, tmp_path_factory):
    rng = random.Random(1)
    item = generate_text(rng, 25)
    rows = [
        (doc_id, f"Menu\n{generate_text(rng, 30)}\n\n Sign in \r", "en", None)
        for doc_id in range(100, 108)
    ]
    rows += [
        *enumerate(EDGE_CASE_TEXTS),
        (None, item, None),
        *[(50, f"{item}!")] * 2,
        (50, "Two words, MIT license"),
    ]
    urls = [
        None,
        "",
        "example.com/en/",
        "HTTP://WWW.Example.com/en/?a=://b",
        "ftp://example.com",
        "://net/es/#x",
    ]
    pages = create_small_df(
        spark,
        [*enumerate(urls), (None, urls[3]), (1, "")],
        "page_id bigint, url string",
    )
    tables = {
        "documents": with_clashing_columns(documents(spark, rows), *OUTPUT_NAMES),
        "benchmark": create_small_df(
            spark,
            [(2, item), (10, item), (3, "two words"), (4, None), (None, "x")],
            "item_id bigint, text string",
        ),
        "pages": with_clashing_columns(pages, *OUTPUT_NAMES),
    }
    edge_case_dir = tmp_path_factory.mktemp("odd_corpus")
    empty_dir = tmp_path_factory.mktemp("empty_corpus")
    for name, df in tables.items():
        df.write.parquet(f"{edge_case_dir}/{name}.parquet")
        df.limit(0).write.parquet(f"{empty_dir}/{name}.parquet")
    return [sample_dir, str(edge_case_dir), str(empty_dir)]


def run_sql(data_dir, query):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "pages"):
            connection.register(name, pq.read_table(f"{data_dir}/{name}.parquet"))
        result = connection.sql(query)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


@pytest.mark.parametrize("name", JOBS)
def test_job_returns_all_rows_and_matches_equivalent_sql(spark, corpus_dirs, name):
    table, id_col = (
        ("pages", "page_id") if name == "url_verdicts" else ("documents", "doc_id")
    )
    for data_dir in corpus_dirs:
        result = JOBS[name](spark, data_dir).toArrow()
        ids = pq.read_table(f"{data_dir}/{table}.parquet", columns=[id_col])
        assert_same_rows(result.select([id_col]).to_pylist(), ids.to_pylist())
        if query := equivalent_sql(JOBS[name]):
            assert_same_rows(result.to_pylist(), run_sql(data_dir, query))


@pytest.mark.parametrize(
    "name",
    [
        "token_counts",
        "language_predictions",
        "pseudonymized_documents",
        "url_verdicts",
        "license_labels",
    ],
)
def test_row_wise_jobs_scan_two_columns_once_without_shuffle(spark, sample_dir, name):
    plan = get_executed_plan(JOBS[name](spark, sample_dir))
    assert "Exchange" not in plan and "BatchEvalPython" not in plan
    assert plan.count("FileScan") == 1 and plan.count("ArrowEvalPython") <= 1
    assert (
        "struct<doc_id:bigint,text:string>" in plan
        or "struct<page_id:bigint,url:string>" in plan
    )


def test_jobs_run_from_cli(spark, sample_dir, tmp_path):
    args = [
        "run",
        "token_counts",
        sample_dir,
        "limit=5",
        "--output",
        f"{tmp_path}/counts",
    ]
    assert main([*args, "--fail-if", "over_limit"], JOBS) == 3
    assert pq.read_table(tmp_path / "counts").column_names == [
        "doc_id",
        "n_bytes",
        "n_tokens",
        "over_limit",
    ]


def test_readme_example(spark, monkeypatch, tmp_path):
    monkeypatch.setattr("modelvane.session.build_session", lambda: spark)
    readme = Path(jobs.__file__).with_name("README.md").read_text(encoding="utf-8")
    (tmp_path / "example.py").write_text(
        re.search(r"```python\n(.*?)```", readme, re.DOTALL)[1], encoding="utf-8"
    )
    rows = (
        runpy.run_path(str(tmp_path / "example.py"))["cleaned"]
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.doc_id, len(row.pseudonyms)) for row in rows] == [(1, 1), (3, 0)]


def test_default_arrow_batch_size_applies_only_when_unset(spark):
    for configured_size, expected in ((None, str(BATCH_BYTES)), ("1g", "1g")):
        session = spark.newSession()
        if configured_size:
            session.conf.set(BATCH_SETTING, configured_size)
        configure_arrow_batch_size(session)
        assert session.conf.get(BATCH_SETTING) == expected
