import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from modelvane.operators.joins import BROADCAST_THRESHOLD_CONF
from modelvane.session import materialize, create_small_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_preserved,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.support.faults import fail_first_task_attempt
from tests.support.tables import assert_same_rows, collect_rows


@pytest.fixture(scope="module")
def planted_dir(spark, tmp_path_factory):
    """Write 40 valid documents (a quarter with a cookie banner), plus rows with IDs 100+ for the stages to remove."""
    rng = random.Random(1)
    benchmark_text = generate_text(rng, 30)
    data_dir = tmp_path_factory.mktemp("planted")
    labels = [("en", "web"), ("de", "books"), ("en", None), (None, "web")] * 10
    rows = [
        (i, generate_text(rng, 120, lang or "en"), lang, source)
        for i, (lang, source) in enumerate(labels)
    ]
    rows[::4] = [
        (doc_id, "We use cookies\n" + text, *rest) for doc_id, text, *rest in rows[::4]
    ]
    rows += [
        (100, "4711 / 0815", None),
        (101, None, None),
        (102, "ένα κείμενο σε άγνωστη γλώσσα", None),
    ]
    rows += [
        (103, *rows[1][1:]),
        (104, rows[2][1] + " thing"),
        rows[3],
        (105, f"{generate_text(rng, 80)} {benchmark_text}"),
    ]
    with_clashing_columns(documents(spark, rows), "score", "n_lines").write.parquet(
        f"{data_dir}/documents.parquet"
    )
    create_small_df(
        spark, [(1, benchmark_text)], "item_id bigint, text string"
    ).write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_each_stage_removes_only_its_injected_bad_data(spark, planted_dir):
    docs = spark.read.parquet(f"{planted_dir}/documents.parquet")
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        result = materialize(stage(spark, docs, planted_dir))
        assert result.drop("epoch").dtypes == docs.dtypes
        assert_clashing_columns_preserved(result)
        docs, results[name] = result, result.collect()

    ids = {name: sorted(row.doc_id for row in rows) for name, rows in results.items()}
    valid_ids = list(range(40))
    assert (
        ids["language_id"]
        == ids["line_dedup"]
        == sorted([*valid_ids, 3, 103, 104, 105])
    )
    assert all(
        "cookies" not in row.text and row.n_chars == len(row.text)
        for row in results["line_dedup"]
    )
    assert (ids["near_dedup"], ids["decontamination"]) == ([*valid_ids, 105], valid_ids)
    assert len(ids["source_mix"]) == pytest.approx(1.5 * len(valid_ids), abs=2)
    assert_same_rows(corpus_pipeline.run(spark, planted_dir), docs)


def test_stage_output_on_skewed_data_unchanged_by_task_retries_and_shuffle_joins(
    spark, planted_dir, setting
):
    docs = spark.read.parquet(f"{planted_dir}/documents.parquet").select(
        "doc_id", "text", "lang", "source", "n_chars"
    )
    hot_key_df = (
        docs.filter("doc_id = 105")
        .withColumn("copy", F.explode(F.lit([*range(150)])))
        .drop("copy")
    )
    docs = materialize(docs.union(hot_key_df).repartition(3))
    expected = [
        collect_rows(stage(spark, docs, planted_dir))
        for _, stage in corpus_pipeline.STAGES
    ]
    setting(BROADCAST_THRESHOLD_CONF, "-1")
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "20")
    for (_, stage), rows in zip(corpus_pipeline.STAGES, expected):
        assert_same_rows(stage(spark, fail_first_task_attempt(docs), planted_dir), rows)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_and_empty_input(
    spark, planted_dir, name, stage
):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(None, "the same row", None, None)] * 2,
        (None, None, None, None),
    ]
    expected = {
        "language_id": 9,
        "line_dedup": 16,
        "near_dedup": 13,
        "decontamination": 16,
    }
    result = stage(spark, documents(spark, rows), planted_dir)
    assert (
        result.count() == expected[name]
        if name in expected
        else result.filter("trim(text) != ''").count() > 0
    )
    assert stage(spark, documents(spark, []), planted_dir).count() == 0
