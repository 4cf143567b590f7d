import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from modelvane.functions.draws import RandomGenerator
from modelvane.llm import jobs
from modelvane.llm.mixing import Mix, round_robin_weights
from modelvane.operators.joins import BROADCAST_THRESHOLD_CONF
from modelvane.session import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_preserved,
    collect_column_by_id,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.support.tables import assert_same_rows, collect_rows


def weights(spark, *rows):
    return create_small_df(spark, rows, "source string, weight double")


def brute_force_targets(sizes, source_weights, budget, max_epochs):
    capped = {}
    while True:
        uncapped = {
            source: weight
            for source, weight in source_weights.items()
            if source not in capped
        }
        remaining_budget = budget * sum(sizes.values()) - sum(capped.values())
        targets = {
            source: remaining_budget * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        newly_capped = {
            source: max_epochs * sizes[source]
            for source in uncapped
            if targets[source] > max_epochs * sizes[source]
        }
        if not newly_capped:
            return targets | capped
        capped |= newly_capped


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(1)
    counts = {"web": 400, "Books": 150, "éditions": 30, "code": 90, "": 8, None: 60}
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [
        (doc_id, generate_text(rng, rng.randint(1, 60)), "en", source)
        for doc_id, source in enumerate(sources)
    ]
    return documents(
        spark, [*rows, (9_000, None, "en", "silent"), (9_001, " ", "en", "web")]
    )


def test_job_meets_capped_targets(spark, corpus, tmp_path):
    corpus.write.parquet(f"{tmp_path}/documents.parquet")
    rows = collect_rows(jobs.source_mix(spark, str(tmp_path)))
    sizes, sampled_sizes = Counter(), Counter()
    for row in rows:
        sizes[row["source"]] += row["size"]
        sampled_sizes[row["source"]] += row["taken"]
    source_weights = dict(
        zip(["", "Books", "code", "silent", "web", "éditions", None], [3, 1, 2] * 3)
    )
    targets = brute_force_targets(sizes, source_weights, 1.5, 2)
    for row in rows:
        assert (row["source_size"], row["target"]) == (
            sizes[row["source"]],
            pytest.approx(targets[row["source"]]),
        )
        epochs = row["target"] / max(row["source_size"], 1)
        assert row["taken"] in (
            row["size"] * math.floor(epochs),
            row["size"] * math.ceil(epochs),
        )
    assert all(
        abs(sampled_sizes[source] - target) <= 30 for source, target in targets.items()
    )


def test_selects_documents_in_sampling_key_order(spark, corpus):
    mix = Mix(
        weights(spark, ("web", 1.0)),
        budget=0.2,
        quality_col=F.col("doc_id") % 5 + 1,
        seed=7,
    )
    sampling_key = -F.ln(
        RandomGenerator(F.struct("doc_id", F.xxhash64("text")), 7).uniform("mix")
    ) / (F.col("doc_id") % 5 + 1)
    keys = dict(corpus.select("doc_id", sampling_key).collect())
    rows = sorted(
        collect_rows(mix.manifest(corpus).filter("source = 'web'")),
        key=lambda row: keys[row["doc_id"]],
    )
    copies = [row["copies"] for row in rows]
    assert copies == sorted(copies, reverse=True) and set(copies) == {0, 1}


def test_small_sample_is_proportional_to_quality(spark):
    docs = spark.range(40_000).selectExpr(
        "id AS doc_id", "'one' AS text", "'web' AS source", "id % 4 AS quality"
    )
    manifest = Mix(
        weights(spark, ("web", 1.0)), budget=0.03, quality_col="quality"
    ).manifest(docs)
    copies_by_quality = dict(manifest.groupBy("quality").agg(F.sum("copies")).collect())
    assert sum(copies_by_quality.values()) == 1_200 and copies_by_quality[0] == 0
    assert [copies_by_quality[quality] for quality in (1, 2, 3)] == pytest.approx(
        [200, 400, 600], abs=55
    )


def test_mix_depends_on_seed_but_not_partitioning(
    spark, corpus, setting, many_partitions
):
    weights_df = round_robin_weights(corpus, [3, 1, 2])
    expected = collect_rows(Mix(weights_df).manifest(corpus))
    assert collect_column_by_id(
        Mix(weights_df, seed=1).manifest(corpus), "copies"
    ) != collect_column_by_id(Mix(weights_df).manifest(corpus), "copies")
    setting(BROADCAST_THRESHOLD_CONF, "-1")
    setting("spark.sql.shuffle.partitions", "13")
    assert_same_rows(Mix(weights_df).manifest(corpus.repartition(7, "text")), expected)


def test_computes_sizes_of_edge_case_and_long_texts(spark):
    texts = [*EDGE_CASE_TEXTS, "a\x0bb\x0cc\xa0d", "word " * 400_000]
    manifest = Mix(weights(spark, ("web", 1.0))).manifest(documents(spark, texts, 1))
    sizes = [len(re.findall(r"[^\x20\x09-\x0D]+", text or "")) for text in texts]
    assert (
        collect_column_by_id(manifest, "size"),
        collect_column_by_id(manifest, "copies"),
    ) == (sizes, [min(size, 1) for size in sizes])


def test_mix_handles_edge_case_ids_weights_and_columns(spark):
    rows = [(1, "a b", "en", None), (1, "a b", "de", None), (None, "c", "en", "x")]
    rows += [(2, "d", "en", "y"), (3, "e", "en", "z")]
    weights_df = weights(
        spark, (None, 1.0), (None, 1.0), ("x", 1.0), ("y", math.nan), ("absent", 5.0)
    )
    mix = Mix(weights_df, budget=9, max_epochs=2)
    docs = with_clashing_columns(documents(spark, rows), "epoch")
    assert sorted(row.copies for row in mix.manifest(docs).collect()) == [0, 0, 2, 2, 2]
    mixed_df = mix.apply(docs)
    expected = [
        {"text": row[1], "lang": row[2], "epoch": epoch}
        for row in rows[:3]
        for epoch in (0, 1)
    ]
    assert_same_rows(mixed_df.select("text", "lang", "epoch"), expected)
    assert_clashing_columns_preserved(mixed_df)


def test_handles_empty_inputs(spark):
    assert Mix(weights(spark, ("web", 1.0))).apply(documents(spark, [])).count() == 0
    assert collect_column_by_id(
        Mix(weights(spark), size_col="n_chars").manifest(documents(spark, ["text"])),
        "copies",
    ) == [0]
