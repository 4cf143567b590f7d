"""Force the operators' code paths for large or skewed data on small inputs and compare with reference results."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from modelvane.learning import isotonic, platt
from modelvane.operators.classification import is_correct, paired_outcomes
from modelvane.operators.divergence import compare_pairs, pair_with_earlier
from modelvane.operators.joins import (
    BROADCAST_THRESHOLD_CONF,
    skew_aware_join,
    find_hot_key_hashes,
    join_on,
    lookup_join,
    estimate_size_bytes,
)
from modelvane.operators.ordered import (
    asof_join,
    asof_merge,
    running_total,
    with_previous_value,
)
from modelvane.operators.outliers import sigma_clip
from modelvane.operators.quantiles import PERCENTILES, percentiles
from modelvane.operators.segments import raked_accuracy
from modelvane.operators.sketches import (
    distinct_sketches,
    estimate_distinct,
    estimate_quantiles,
    heavy_hitters,
    quantile_sketches,
)
from modelvane.operators.unbinned import cdf_distances
from modelvane.plans.catch_model import (
    BASELINE_LOG,
    LABEL,
    LOADED,
    LOG,
    MODEL,
    PLAY,
    PREDICTION,
    SCORE,
    SLICE_COLS,
)
from modelvane.session import create_small_df
from modelvane.sources.tables import read_table
from tests.support.tables import assert_same_rows, collect_rows

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where half the rows share one hot key and some keys are null."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 'hot' WHEN id % 101 > 0 THEN string(id % 997) END AS key"
    return spark.range(16_000, numPartitions=16).selectExpr(key_expr, "id")


@pytest.fixture
def no_broadcast(setting):
    setting(BROADCAST_THRESHOLD_CONF, "-1")
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")


def max_partition_share(df):
    partition_sizes = Counter(
        row["task"]
        for row in collect_rows(df.withColumn("task", F.spark_partition_id()))
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def test_detects_only_hot_keys(skewed):
    assert len(find_hot_key_hashes(skewed, ["key"])) == 1
    assert not find_hot_key_hashes(skewed, ["key", "id"])


def test_size_estimate_accounts_for_variable_length_values(spark):
    df = spark.range(10).selectExpr(
        "id", "repeat('x', 1000) AS text", "struct(array(repeat('y', 1000))) AS nested"
    )
    assert 20_000 < estimate_size_bytes(df) < 21_000


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_join_reduces_skew_and_matches_plain_join(
    skewed, no_broadcast, how
):
    keys_df = skewed.groupBy("key").agg(F.max("id").alias("last"))
    lookup_df = keys_df.filter(
        "key != 'hot' AND last % 3 = 0"
        if how == "left_anti"
        else "key <=> 'hot' OR last % 9 > 0"
    )
    joined_df = lookup_join(skewed, lookup_df, ["key"], how)
    assert_same_rows(joined_df, join_on(skewed, lookup_df, ["key"], how))
    assert (
        max_partition_share(joined_df)
        < 0.33
        < 0.5
        < max_partition_share(join_on(skewed, lookup_df, ["key"], how))
    )


def test_lookup_join_prevents_auto_broadcast_when_measured_size_exceeds_threshold(
    skewed, setting, capsys
):
    setting(BROADCAST_THRESHOLD_CONF, "1000")
    lookup_join(skewed, skewed.groupBy("key").count(), ["key"]).explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_skew_aware_join_handles_hot_keys_on_both_sides(spark, no_broadcast):
    ids_df = spark.range(8_000, numPartitions=16)
    left_df = ids_df.selectExpr("if(id % 4 > 0, 4, id) AS key", "id AS a")
    right_df = ids_df.selectExpr("int(if(id % 4 > 0, 8, id)) AS key", "id AS b")
    joined_df = skew_aware_join(left_df, right_df, ["key"])
    assert_same_rows(joined_df, left_df.join(right_df, "key"))
    assert max_partition_share(joined_df) < 0.33


def test_blockwise_windows_match_plain_windows(skewed):
    df = skewed.withColumn("sparse", F.expr("if(id % 3000 = 2, id, NULL)"))
    totals_df = running_total(df, ["key"], "id", "id", "upto")
    assert_same_rows(
        totals_df, running_total(df, ["key"], "id", "id", "upto", fit_in_tasks=True)
    )
    assert max_partition_share(totals_df) < 0.2
    previous_df = with_previous_value(df, ["key"], ["id"], "sparse", "previous")
    assert_same_rows(
        previous_df,
        with_previous_value(
            df, ["key"], ["id"], "sparse", "previous", fit_in_tasks=True
        ),
    )


def test_asof_join_above_broadcast_threshold_shuffles_only_rare_keys(spark, setting):
    def walk_plan(node):
        yield node
        for i in range(node.children().size()):
            yield from walk_plan(node.children().apply(i))

    key_expr = (
        "CASE WHEN id % 10 = 0 THEN id DIV 10 WHEN id % 10 < 9 THEN id % 10 END AS key"
    )
    left_df = spark.range(10_000, numPartitions=4).selectExpr(key_expr, "id AS at")
    right_df = (
        spark.range(2_000)
        .selectExpr("nullif(id % 1000, 3) AS key", "id * 4 AS at", "id")
        .filter("id % 1000 != 5")
    )
    expected = collect_rows(
        asof_join(left_df, right_df, ["key"], "at").select("key", "at", "step.id")
    )
    setting(BROADCAST_THRESHOLD_CONF, "10000")
    setting("spark.sql.adaptive.enabled", "false")
    joined_df = asof_join(left_df, right_df, ["key"], "at").select(
        "key", "at", "step.id"
    )
    assert_same_rows([row.asDict() for row in joined_df.collect()], expected)
    nodes = list(walk_plan(joined_df._jdf.queryExecution().executedPlan()))
    shuffle_counts = [
        node.metrics().apply("shuffleRecordsWritten").value()
        for node in nodes
        if node.nodeName() == "Exchange"
    ]
    assert 0 < sum(shuffle_counts) <= 2_000 and "Sort" not in {
        node.nodeName() for node in nodes
    }


def test_asof_merge_matches_asof_join(skewed):
    left_df = skewed.union(skewed.filter("id < 900"))
    right_df = skewed.filter("id % 350 IN (0, 7) AND id > 0")
    merged_df = asof_merge(left_df, right_df, ["key"], "id")
    assert_same_rows(merged_df, asof_join(left_df, right_df, ["key"], "id"))
    boundary_df = (
        merged_df.filter("id IN (348, 350, 698)")
        .selectExpr("id", "step.id AS since")
        .distinct()
    )
    assert dict(boundary_df.collect()) == {348: None, 350: 350, 698: 350}


@pytest.mark.parametrize("max_task_rows", [10, 1_000_000])
def test_percentiles_are_exact_with_dense_buckets(spark, max_task_rows):
    rng = np.random.default_rng(1)
    groups = {
        "crowded": 1e9 + rng.normal(size=700),
        "tied": 1e9 + rng.integers(5, size=300).astype(float),
        "wide": rng.choice([-1, 1], 300) * 10.0 ** rng.uniform(-300, 300, 300),
        "single": np.array([-0.0]),
    }
    df = create_small_df(
        spark,
        [(name, x) for name, values in groups.items() for x in values],
        "g string, x double",
    )
    result = percentiles(
        df, ["g"], ["x"], PERCENTILES, pool="g", max_task_rows=max_task_rows
    ).collect()
    groups[":all"] = np.concatenate(list(groups.values()))
    assert len(result) == len(groups)
    for row in result:
        expected = np.quantile(groups[row.g], list(PERCENTILES.values()))
        assert [row[name] for name in PERCENTILES] == pytest.approx(
            expected, rel=1e-14, abs=0
        )


def test_cdf_distances_across_many_blocks(spark):
    samples = {0: range(0, 400), 1: range(0, 400), 2: range(100, 500), 3: [1e6]}
    rows = [
        ("x", sample_id, float(value), 2)
        for sample_id, values in samples.items()
        for value in values
    ]
    counts_df = create_small_df(
        spark, rows, "name string, member int, value double, n bigint"
    )
    result_df = cdf_distances(
        counts_df, ["name"], [(1, 0), (2, 0), (3, 0), (4, 0)], max_task_rows=50
    ).orderBy("current")
    distances = [(row.ks_statistic, row.wasserstein) for row in result_df.collect()]
    assert distances == [
        (0, 0),
        pytest.approx((0.25, 100)),
        pytest.approx((1, 1e6 - 199.5)),
    ]


def test_drift_metrics_for_high_cardinality_column(spark):
    shifted_value_expr = "string(id DIV 2 + id % 2 * 25000) AS value"
    counts_df = spark.range(200_000).selectExpr(
        "int(id % 2) AS day", shifted_value_expr, "1 AS n"
    )
    (drift,) = compare_pairs(
        pair_with_earlier(counts_df, ["day"], "day", F.col("day") + 1), ["day"]
    ).collect()
    assert (
        drift.js_distance,
        drift.chi_sq_statistic,
        drift.chi_sq_dof,
    ) == pytest.approx((0.5, 50_000, 124_999))


def test_sketches_stay_within_error_bounds_after_compaction(spark):
    num_rows = 400_000
    df = spark.range(num_rows, numPartitions=8).selectExpr(
        "id",
        "id % 7 AS part",
        "CASE WHEN id % 49 = 0 THEN -1 WHEN id % 101 = 0 THEN -2 ELSE id END AS value",
    )
    probabilities = list(PERCENTILES.values())
    quantiles = (
        estimate_quantiles(quantile_sketches(df, ["part"], ["id"]), [], probabilities)
        .first()
        .quantiles
    )
    assert np.array(quantiles) / num_rows == pytest.approx(probabilities, abs=0.005)
    distinct_count = (
        estimate_distinct(distinct_sketches(df, ["part"], ["id"]), [])
        .first()
        .distinct_estimate
    )
    assert distinct_count == pytest.approx(num_rows, rel=0.05)
    (top_item,) = heavy_hitters(df, [], ["value"]).collect()
    assert (top_item.value, top_item.count_estimate) == (
        "-1",
        pytest.approx(num_rows / 49, abs=0.002 * num_rows),
    )


def test_distributed_sigma_clip_matches_in_memory(spark):
    rows = [(None, 0.1)] * 7 + [
        ("a", float(value)) for value in [*range(40), 150, 9_999, math.inf]
    ]
    df = create_small_df(spark, rows, "g string, x double")
    clipped = collect_rows(sigma_clip(df, ["g"], ["x"], max_task_rows=0))
    assert {row["g"]: (row["n_kept"], row["passes"]) for row in clipped} == {
        None: (7, 0),
        "a": (40, 2),
    }
    assert_same_rows(clipped, sigma_clip(df, ["g"], ["x"]))


def test_distributed_sigma_clip_matches_in_memory_as_bounds_tighten(spark):
    df = spark.range(400).selectExpr(
        "id % 2 AS g", "if(id % 2 = 0, pow(1.03, id), 1e9 + tan(id)) AS x"
    )
    clipped = collect_rows(sigma_clip(df, ["g"], ["x"], max_task_rows=0))
    assert min(row["passes"] for row in clipped) > 3
    assert_same_rows(clipped, sigma_clip(df, ["g"], ["x"]), tolerance=1e-7)


def test_distributed_raking_matches_in_memory(spark, awkward_dir):
    log_df = read_table(spark, awkward_dir, LOG)
    baseline_df = read_table(spark, awkward_dir, BASELINE_LOG)
    args = log_df, baseline_df, [MODEL], SLICE_COLS, is_correct(PREDICTION, LABEL), 2
    assert_same_rows(raked_accuracy(*args, max_task_rows=0), raked_accuracy(*args))


def test_paired_outcomes_above_pivot_limit_match_pivoted_result(spark, awkward_dir):
    args = read_table(spark, awkward_dir, LOG), PLAY, MODEL, LOADED, PREDICTION, LABEL
    assert_same_rows(paired_outcomes(*args, max_pivoted=2), paired_outcomes(*args))


def test_range_partitioned_isotonic_fit_matches_direct_fit(spark, sample_dir):
    args = read_table(spark, sample_dir, LOG), [MODEL], SCORE, LABEL
    assert_same_rows(
        isotonic.fit_pools(*args, max_task_rows=5), isotonic.fit_pools(*args)
    )


def test_platt_scaling_converges_from_coarse_initialization(spark, awkward_dir):
    args = read_table(spark, awkward_dir, LOG), [MODEL], SCORE, LABEL
    assert_same_rows(
        platt.fit_platt_scaling(*args, bins_per_logit=0.2),
        platt.fit_platt_scaling(*args),
        1e-4,
    )
