"""Tests for model fitting on degenerate inputs and on data with known injected effects."""

import random
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from modelvane.learning import challenger, platt
from modelvane.learning.causes import RootCauseAnalysis
from modelvane.learning.challenger import train_and_score
from modelvane.learning.clusters import Clusters
from modelvane.learning.discriminant import Discriminant, cross_fitted_scores
from modelvane.learning.gaussian import Gaussian, least_squares
from modelvane.operators.scores import score_quality
from modelvane.plans.alerts.jobs import explain_alert
from modelvane.plans.catch_model import (
    LABEL,
    LOG,
    MEASUREMENT_COLS,
    MODEL,
    PLAY,
    PREDICTION,
    TIME,
)
from modelvane.plans.models.jobs import train_challenger_model
from modelvane.session import create_small_df
from tests.support.brute_force import group_by_keys
from tests.support.tables import assert_same_rows, load, collect_rows, write_tables


@pytest.mark.parametrize(
    ("second", "is_singular"),
    [
        ("0.1D", True),
        ("3 * a + 0.7D", True),
        ("1e-9 * cos(id)", False),
        ("1e9 + cos(id)", False),
    ],
)
def test_singularity_check_is_scale_invariant(spark, second, is_singular):
    df = spark.range(1_000, numPartitions=3).selectExpr(
        "id", "sin(id) AS a", f"{second} AS b", "2 * a + 1 AS y"
    )
    assert Gaussian.fit(df, ["a", "b"]).is_singular == is_singular
    max_error = df.agg(
        F.max(F.abs(least_squares(df, "y", ["a", "b"]) - F.col("y")))
    ).first()[0]
    assert max_error is None if is_singular else max_error < 1e-6


def test_clusters_are_non_empty_with_many_duplicate_points(spark):
    df = create_small_df(
        spark,
        [(0.0, 0.0)] * 500 + [(1.0, 0.0), (0.0, 0.001), (9.0, 9.0)],
        "a double, b double",
    )
    assert Clusters.fit(df, 5) is None
    for clusters in (
        Clusters.fit(df, 4),
        Clusters.settle(df, [[0.0, 0.0], [-50.0, 0.0]], 4, 0.09),
    ):
        assert sorted(clusters.shares) == pytest.approx([1 / 503] * 3 + [500 / 503])


def test_platt_scaling_requires_overlapping_classes(spark):
    groups = {
        "one label": [(0.2, 1), (0.7, 1)],
        "touching": [(0.2, 0), (0.5, 0), (0.5, 1), (0.8, 1)],
        "reversed": [(0.2, 1), (0.8, 0)],
        "equal once limited": [(0.0, 0), (0.00001, 1), (0.00002, 0)],
        "barely overlapping": [(0.1, 0), (0.5001, 0), (0.5, 1), (0.9, 1)],
    }
    rows = [(name, *row) for name, group_rows in groups.items() for row in group_rows]
    df = create_small_df(spark, rows, "g string, p double, y int")
    log_losses = {
        row.g: row.log_loss_after
        for row in platt.fit_platt_scaling(df, ["g"], "p", "y").collect()
    }
    assert log_losses.pop("barely overlapping") == pytest.approx(
        np.log(2) / 2, rel=0.002
    )
    assert log_losses == dict.fromkeys(log_losses, None)


def test_discriminant_detects_correlation_shift_without_label_leakage(spark):
    def cross_fit(label_expr):
        df = spark.range(4_000, numPartitions=1).selectExpr(
            "id", "randn(1) AS a", "randn(2) AS noise"
        )
        correlated_expr = "0.6 * noise + if(id < 2000, 0.8, -0.8) * a AS b"
        df = df.selectExpr(
            "*", correlated_expr, "7D AS c", f"int({label_expr}) AS flag"
        )
        return cross_fitted_scores(
            df, ["a", "b", "c"], F.col("flag") == 1, "id", "score"
        )

    assert (
        score_quality(cross_fit("id < 2000"), [], "score", "flag").first().roc_auc
        > 0.85
    )
    scores = [
        cross_fit(expr).filter("id = 5").first().score
        for expr in ("id < 2000", "id < 2000 AND id != 5")
    ]
    assert scores[0] == scores[1]


def test_discriminant_scores_are_neither_rounded_nor_clamped(spark):
    feature_exprs = "randn(3) AS a", "a + randn(4) * if(id < 1500, 1, 0.1) AS b"
    df = spark.range(3_000, numPartitions=1).selectExpr("id", *feature_exprs)
    scored_df = cross_fitted_scores(df, ["a", "b"], F.col("id") >= 1_500, "id", "score")
    scores = [row.score for row in scored_df.filter("id < 1500").collect()]
    assert len(set(scores)) == 1_500 and 0 < min(scores) < 1e-17


def test_discriminant_fits_three_row_minority_class(spark):
    df = spark.range(200, numPartitions=1).selectExpr(
        "id", "randn(4) + if(id < 3, 9, 0) AS a"
    )
    scores = dict(
        Discriminant.fit(df, ["a"], F.col("id") < 3)
        .score(df, "score")
        .select("id", "score")
        .collect()
    )
    assert set(sorted(scores, key=scores.get)[-3:]) == {0, 1, 2}


def test_challenger_handles_high_cardinality_and_unseen_categories(spark):
    train_df = spark.range(30_000).selectExpr(
        "concat('park ', id % 1000) AS park", "int(id % 1000 % 3 = 0) AS y"
    )
    test_df = train_df.distinct().union(
        create_small_df(spark, [("unseen", None)], "park string, y int")
    )
    scores = group_by_keys(
        collect_rows(train_and_score(train_df, test_df, [], ["park"], "y", "p")), "y"
    )
    neg, (unseen,), pos = (
        [row["p"] for row in scores[label,]] for label in (0, None, 1)
    )
    assert (
        len(neg + pos) == 1_000
        and max(neg) < 0.1
        and min(pos) > 0.9
        and max(neg) < unseen < min(pos)
    )


def test_challenger_splits_large_partition_without_dropping_rows(spark, monkeypatch):
    def fit_spy(estimator, features_df):
        partition_sizes.extend(
            size
            for _, size in features_df.groupBy(F.spark_partition_id()).count().collect()
        )
        return original_fit(estimator, features_df)

    df = spark.range(4_000, numPartitions=1).selectExpr(
        "id", "sin(id) AS x", "int(sin(id) > cos(7 * id)) AS y"
    )
    expected = collect_rows(train_and_score(df, df, ["x"], [], "y", "p"))
    partition_sizes = []
    original_fit = challenger.LogisticRegression.fit
    monkeypatch.setattr(challenger.LogisticRegression, "fit", fit_spy)
    monkeypatch.setattr(challenger, "ROWS_PER_TASK", 250)
    assert_same_rows(train_and_score(df, df, ["x"], [], "y", "p"), expected)
    assert sum(partition_sizes) == 4_000 and max(partition_sizes) < 320


def test_challenger_scores_are_independent_of_holdout_labels(
    spark, namespace, awkward_dir, tmp_path
):
    cutoff = datetime(2025, 6, 5)
    log = [
        row | {LABEL: 0} if row[TIME] and row[TIME] >= cutoff else row
        for row in load(awkward_dir, LOG)
    ]
    relabeled_df = train_challenger_model(
        spark, write_tables(tmp_path, inference_log=log)
    ).drop(LABEL)
    assert_same_rows(
        train_challenger_model(spark, awkward_dir, schema=namespace.schema).drop(LABEL),
        relabeled_df,
    )
    report_df = namespace.table("challenger_scores_report").read()
    assert (
        report_df.columns == [MODEL, "n", "logged_accuracy", "challenger_accuracy"]
        and not report_df.isEmpty()
    )


def test_explain_alert_ranks_injected_root_cause_first(spark, tmp_path):
    rng = random.Random(3)

    def make_play(day, index, is_misclassified=False, **overrides):
        features = {name: rng.uniform(1, 7) for name in MEASUREMENT_COLS}
        label = int(features["hang_time"] > 4)
        metadata = {PLAY: f"{day}/{index}", TIME: datetime(2025, 5, day)}
        defaults = {MODEL: "old", "stadium": "Easy", "sensor_id": 1}
        return (
            features
            | metadata
            | defaults
            | {LABEL: label, PREDICTION: label ^ is_misclassified}
            | overrides
        )

    def flip_label(row):
        return row | {LABEL: 1 - row[LABEL]}

    # Inject one fault type per day into every other play.
    faults = {
        10: (
            "model_rollout",
            lambda *key: make_play(*key, rng.random() < 0.5, model_version="new"),
        ),
        11: ("sensor_recalibration", lambda *key: make_play(*key, True, sensor_id=2)),
        12: ("bad_batch", lambda *key: make_play(*key, True, hang_time=None)),
        13: ("traffic_mix", lambda *key: make_play(*key, True, stadium="Hard")),
        14: ("label_changes", lambda *key: flip_label(make_play(*key))),
        15: ("label_changes", lambda *key: flip_label(make_play(*key))),
        16: ("unexplained", lambda *key: make_play(*key, True)),
    }
    log = [
        (make_faulty if i % 2 else make_play)(day, i)
        for day, (_, make_faulty) in faults.items()
        for i in range(200)
    ]
    hard_stadium_rows = [make_play(2, i, True, stadium="Hard") for i in range(100)]
    rows_to_correct = [row for row in log if row[TIME].day == 14]
    data_dir = write_tables(
        tmp_path,
        inference_log=log + [make_play(17, i) for i in range(200)],
        baseline_log=[make_play(1, i) for i in range(2_000)] + hard_stadium_rows,
        sensor_calibrations=[
            {
                "calibration_id": 1,
                "sensor_id": 2,
                "calibrated_at": datetime(2025, 5, 11),
            }
        ],
        label_updates=[
            {
                "update_id": i,
                PLAY: row[PLAY],
                "labeled_at": row[TIME] + timedelta(1),
                LABEL: row[PREDICTION],
            }
            for i, row in enumerate(rows_to_correct)
        ],
    )
    alerts = group_by_keys(
        collect_rows(explain_alert(spark, data_dir).orderBy("rank")), "day"
    )
    assert {day.day: rows[0]["cause"] for (day,), rows in alerts.items()} == {
        day: fault[0] for day, fault in faults.items()
    }
    for top_cause, *other_causes in alerts.values():
        assert (
            top_cause["accuracy_lost"] > 0.35 > 0.15 > other_causes[0]["accuracy_lost"]
        )


def test_attribution_ignores_future_days_and_varies_smoothly_with_control_count(spark):
    play_exprs = (
        "'old' AS model",
        "'park' AS park",
        "double(id % 2) AS x",
        "int(id % 2) AS y",
    )
    baseline_df = spark.range(200).selectExpr(*play_exprs, "y AS guess")
    # Day 0 has 100 control rows, all classified correctly. Each later day N has N control rows, all misclassified.
    log_df = spark.range(4_000).selectExpr(
        *play_exprs,
        "id div 100 AS day",
        "if(day = 0, y, 1 - y) AS guess",
        "day > 0 AND id % 100 >= day AS is_recalibrated",
        "false AS is_faulty",
        "y AS final_label",
    )

    def get_recalibration_loss(*days):
        df = log_df.filter(F.col("day").isin(0, *days))
        causes_df = RootCauseAnalysis("model", "guess", "y", ["x"], ["park"]).rank(
            df, baseline_df, 0.85
        )
        attribution = causes_df.filter(
            (F.col("cause") == "sensor_recalibration") & (F.col("day") == days[0])
        ).first()
        assert attribution.controls == days[0]
        return attribution.accuracy_lost

    day_29_loss = get_recalibration_loss(29)
    day_30_loss = get_recalibration_loss(30)
    assert 0 < day_29_loss - day_30_loss < 0.02
    assert get_recalibration_loss(29, 35, 39) == pytest.approx(day_29_loss)


def test_attributions_sum_to_total_accuracy_loss(spark, on_all_tables):
    def check(data_dir):
        for causes in group_by_keys(
            collect_rows(explain_alert(spark, data_dir)), "day", MODEL
        ).values():
            loss = causes[0]["baseline_accuracy"] - causes[0]["accuracy"]
            assert sum(row["accuracy_lost"] for row in causes) == pytest.approx(loss)
            assert sorted(row["rank"] for row in causes) == [1, 2, 3, 4, 5, 6]

    on_all_tables(check)
