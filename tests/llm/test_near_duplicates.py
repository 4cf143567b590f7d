import math
import random
from collections import Counter
from dataclasses import replace
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from modelvane.llm.near_duplicates import (
    Similarity,
    drop_near_duplicates,
    linking,
    near_duplicate_classes,
)
from modelvane.llm.near_duplicates.components import connected_components
from modelvane.llm.near_duplicates.frequencies import (
    PACKET_SCHEMA,
    ButterflyNetwork,
    decode_totals,
)
from modelvane.llm.near_duplicates.sampling import weighted_samples
from modelvane.operators.joins import BROADCAST_THRESHOLD_CONF
from modelvane.session import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_preserved,
    collect_column_by_id,
    documents,
    edited,
    generate_text,
    with_clashing_columns,
    tokenize_words,
)
from tests.support.tables import assert_same_rows

# Low limits force many shards, blocks and contraction rounds with only a few hundred texts.
SMALL_TASK_CONFIG = Similarity(shard_bytes=8_000, block_texts=6, task_links=150)


def brute_force_components(n_nodes, edges):
    labels = list(range(n_nodes))
    for left, right in edges:
        low, high = sorted((labels[left], labels[right]))
        labels = [low if label == high else label for label in labels]
    return labels


def brute_force_classes(texts, threshold=0.8):
    """Compute near-duplicate classes from all-pairs weighted Jaccard similarity."""
    texts = [text or "" for text in texts]
    counts = {}
    for text in texts:
        words = tokenize_words(text.lower())
        counts[text] = Counter(
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
        )
    doc_freqs = Counter(shingle for shingles in counts.values() for shingle in shingles)
    idf = {
        shingle: 2 - math.log(1 + doc_freq) / math.log(1 + len(counts))
        for shingle, doc_freq in doc_freqs.items()
    }

    def is_near_duplicate(left, right):
        min_counts = counts[left] & counts[right]
        max_counts = counts[left] | counts[right]
        intersection, union = (
            sum(n * idf[shingle] for shingle, n in counter.items())
            for counter in (min_counts, max_counts)
        )
        return left == right or union > 0 and intersection / union >= threshold - 1e-9

    pairs = combinations(range(len(texts)), 2)
    return brute_force_components(
        len(texts), [(a, b) for a, b in pairs if is_near_duplicate(texts[a], texts[b])]
    )


@pytest.fixture(scope="module")
def families():
    """Generate one large cluster, several small ones and an edit chain, with similarities above and below the threshold."""
    rng = random.Random(1)
    original = generate_text(rng, 110)
    texts = [original] * 20 + [
        edited(rng, original, rng.randint(1, 4)) for _ in range(90)
    ]
    for _ in range(25):
        texts.append(generate_text(rng, rng.randint(40, 200)))
        texts += [
            edited(rng, texts[-1], rng.randint(0, 5)) for _ in range(rng.randint(0, 3))
        ]
    for _ in range(25):
        texts.append(edited(rng, texts[-1], 1))
    texts += EDGE_CASE_TEXTS * 2
    rng.shuffle(texts)
    return texts, brute_force_classes(texts)


def test_classes_match_brute_force(spark, families):
    texts, expected = families
    classes = near_duplicate_classes(documents(spark, texts))
    assert collect_column_by_id(classes, "class_id") == expected
    assert collect_column_by_id(classes, "class_size") == [
        expected.count(label) for label in expected
    ]
    assert 50 < len(set(expected)) < len(set(texts)) - 50


@pytest.mark.parametrize("block_texts", [4, 60])
def test_large_cluster_with_overlapping_edits_matches_brute_force(spark, block_texts):
    rng = random.Random(7)
    words = generate_text(rng, 70).split()
    deletions = [
        rng.sample(range(4, 70, 4), rng.choice([2, 2, 3, 4])) for _ in range(260)
    ]
    texts = [
        " ".join(word for i, word in enumerate(words) if i not in indices)
        for indices in deletions
    ]
    expected = brute_force_classes(texts)
    assert 10 < len(set(expected)) < 200
    classes = near_duplicate_classes(
        documents(spark, texts), Similarity(block_texts=block_texts)
    )
    assert collect_column_by_id(classes, "class_id") == expected


def test_classes_unchanged_with_small_tasks_and_broadcast_disabled(
    spark, families, setting
):
    texts, expected = families
    setting(BROADCAST_THRESHOLD_CONF, "-1")
    assert (
        collect_column_by_id(
            near_duplicate_classes(documents(spark, texts, 5), SMALL_TASK_CONFIG),
            "class_id",
        )
        == expected
    )


def test_classes_unchanged_with_multilevel_count_aggregation(spark, families):
    texts, expected = families
    classes = near_duplicate_classes(
        documents(spark, texts), Similarity(shard_bytes=8_000, fan_out=3)
    )
    assert collect_column_by_id(classes, "class_id") == expected


@pytest.mark.parametrize(("fan_out", "levels"), [(50, 1), (5, 2), (2, 4)])
def test_each_shard_receives_exact_shingle_totals(spark, fan_out, levels):
    rng = np.random.default_rng(8)
    network = ButterflyNetwork.between(11, fan_out, 4)
    hash_pool = np.append(
        rng.integers(0, 2**64, 300, np.uint64), np.array([0, 2**64 - 1], np.uint64)
    )
    shards = [
        np.unique(rng.choice(hash_pool, size))
        for size in (1, 2, 900, 40, 40, 0, 150, 150, 9, 70, 300)
    ]
    counts = [rng.integers(1, 1_000, len(hashes)) for hashes in shards]
    totals = Counter()
    for hashes, shard_counts in zip(shards, counts):
        totals.update(dict(zip(hashes, shard_counts)))
    packets = pa.concat_tables(
        network.packets(shard_id, *shard)
        for shard_id, shard in enumerate(zip(shards, counts))
    )

    def decode_replies(replies):
        return pa.table(
            {"sender": replies["sender"][:1], "totals": [decode_totals(replies)]}
        )

    replies = network.replies(
        spark.createDataFrame(packets.combine_chunks(), PACKET_SCHEMA)
    )
    actual = dict(
        replies.applyInArrow(
            decode_replies, "sender int, totals array<float>"
        ).collect()
    )
    assert network.levels == levels
    assert actual == {
        shard_id: [totals[h] for h in hashes]
        for shard_id, hashes in enumerate(shards)
        if len(hashes)
    }


def test_packets_stay_large_for_100_tb_corpus():
    config = Similarity()
    n_shards = 10**14 // config.shard_bytes
    network = ButterflyNetwork.between(n_shards, config.fan_out, 100_000)
    assert network.levels == 2 and network.radix**2 >= n_shards
    for level, bits in enumerate((64, 48)):
        hashes = np.unique(
            np.random.default_rng(level).integers(0, 2**bits, 1_000_000, np.uint64)
        )
        packets = network.packets(n_shards - 1, hashes, np.ones(len(hashes)), level)
        assert (
            len(packets["receiver"].unique())
            == packets.num_rows
            == network.radix
            < len(hashes) / 200
        )


def test_finds_non_pivot_matches_across_blocks(spark):
    rng = random.Random(2)
    prefix = generate_text(rng, 150)
    suffixes = [generate_text(rng, 30) for _ in range(30)]
    texts = [
        f"{prefix} {suffix} {last_word}"
        for suffix in suffixes
        for last_word in ("yes", "no")
    ]
    expected = brute_force_classes(texts)
    assert len(set(expected)) == len(suffixes)
    few_bands_config = replace(SMALL_TASK_CONFIG, bands=6, band_samples=1)
    assert (
        collect_column_by_id(
            near_duplicate_classes(documents(spark, texts), few_bands_config),
            "class_id",
        )
        == expected
    )


def test_verification_work_is_linear_for_large_cluster(spark, monkeypatch):
    row_counts, verify = [], linking._verify
    monkeypatch.setattr(
        linking,
        "_verify",
        lambda df, *args: row_counts.append(df.count()) or verify(df, *args),
    )
    original = generate_text(random.Random(3), 200)
    docs = documents(spark, [f"{original} page{i}" for i in range(1_500)])
    assert set(
        collect_column_by_id(
            near_duplicate_classes(docs, Similarity(block_texts=30)), "class_id"
        )
    ) == {0}
    assert sum(row_counts) < 2 * 1_500


def test_shared_passage_does_not_merge_distinct_documents(spark):
    rng = random.Random(4)
    passage = generate_text(rng, 80)
    docs = documents(spark, [f"{generate_text(rng, 40)} {passage}" for _ in range(30)])
    assert collect_column_by_id(near_duplicate_classes(docs), "class_id") == list(
        range(30)
    )


def test_similarity_threshold_is_inclusive(spark):
    docs = documents(spark, ["a " * 8, "a " * 9, "b " * 7, "b " * 9])
    assert collect_column_by_id(near_duplicate_classes(docs), "class_id") == [
        0,
        0,
        2,
        3,
    ]


def test_similarity_uses_full_text_of_long_documents(spark):
    rng = random.Random(5)
    prefix = generate_text(rng, 100_000)
    suffix = generate_text(rng, 60_000)
    texts = [
        f"{prefix} {suffix}",
        f"{prefix} {generate_text(rng, 60_000)}",
        edited(rng, f"{prefix} {suffix}".upper(), 300),
    ]
    assert collect_column_by_id(
        near_duplicate_classes(documents(spark, texts)), "class_id"
    ) == [0, 1, 0]


def test_rows_with_null_or_duplicate_ids_are_deduplicated_by_text(spark):
    text_a, text_b, text_c = (
        generate_text(random.Random(seed), 60) for seed in range(3)
    )
    rows = [
        (7, text_a),
        (7, text_a),
        (7, text_a, "de"),
        (7, text_b),
        (None, text_a),
        (9, text_a + " end"),
        (None, text_c),
    ]
    docs = documents(spark, rows + [(None, text_c)])
    classes = Counter(map(tuple, near_duplicate_classes(docs).collect()))
    assert classes == {
        (7, 7, 5): 3,
        (None, 7, 5): 1,
        (9, 7, 5): 1,
        (7, 7, 1): 1,
        (None, None, 2): 2,
    }
    deduped_df = drop_near_duplicates(with_clashing_columns(docs))
    assert Counter(row[:2] for row in deduped_df.collect()) == {
        (7, text_a): 1,
        (7, text_b): 1,
        (None, text_c): 1,
    }
    assert_clashing_columns_preserved(deduped_df)
    assert_same_rows(
        deduped_df.select(docs.columns),
        drop_near_duplicates(docs.repartition(2, "lang")),
    )


def test_keeps_smallest_id_per_class(spark, families):
    texts, expected = families
    deduped_df = drop_near_duplicates(documents(spark, texts))
    assert sorted(row.doc_id for row in deduped_df.collect()) == sorted(set(expected))


def test_handles_empty_input_and_texts_without_words(spark):
    assert near_duplicate_classes(documents(spark, [])).count() == 0
    assert drop_near_duplicates(documents(spark, [])).count() == 0
    assert collect_column_by_id(
        near_duplicate_classes(documents(spark, [None, "", "?", "!", "?"])), "class_id"
    ) == [0, 0, 2, 3, 2]


@pytest.mark.parametrize("n_shingles", [1, 3, 40, 700])
def test_sample_collision_rate_approximates_weighted_jaccard(n_shingles):
    rng = np.random.default_rng(n_shingles)
    shingles = rng.integers(0, 2**64, n_shingles, np.uint64)
    weights_a, weights_b = rng.gamma(2, 2, (2, n_shingles)).astype(np.float32)
    collision_rate = (
        weighted_samples(shingles, weights_a, 8_000)
        == weighted_samples(shingles, weights_b, 8_000)
    ).mean()
    assert collision_rate == pytest.approx(
        np.minimum(weights_a, weights_b).sum() / np.maximum(weights_a, weights_b).sum(),
        abs=0.02,
    )


@pytest.mark.parametrize("task_links", [40, 10_000])
def test_connected_components_of_chain_star_and_random_graphs(spark, task_links):
    rng = random.Random(6)
    edges = [(node, node + 1) for node in range(150)] + [
        (200, leaf) for leaf in range(201, 350)
    ]
    edges += [
        (rng.randrange(400, 600), rng.randrange(400, 600)) for _ in range(120)
    ] + [(5, 6), (700, 700)]
    actual = dict(
        connected_components(
            create_small_df(spark, edges, "left bigint, right bigint"), task_links
        ).collect()
    )
    expected = brute_force_components(701, edges)
    assert actual.keys() == {
        node for edge in edges if edge[0] != edge[1] for node in edge
    }
    assert all(
        expected[component] == expected[node] for node, component in actual.items()
    )
    assert len(set(actual.values())) == len({expected[node] for node in actual})


def test_rejects_invalid_threshold():
    with pytest.raises(ValueError, match="threshold"):
        Similarity(threshold=1.5)
