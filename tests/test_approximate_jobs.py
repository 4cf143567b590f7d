"""Test error bounds and invariants for jobs whose output is approximate or only partially specified."""

import math
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from modelvane.operators.quantiles import PERCENTILES
from modelvane.plans.catch_model import (
    CONTINUOUS_COLS,
    LABEL,
    MODEL,
    PLAY,
    PREDICTION,
    SCORE,
    SLICE_COLS,
    TIME,
)
from modelvane.plans.logs.jobs import preview_log
from modelvane.plans.models.jobs import (
    cluster_mix_drift,
    drift_classifier,
    recalibrate_scores,
    train_challenger_model,
)
from modelvane.plans.profiles.jobs import (
    approx_distinct_rollup,
    approx_profile_quantiles,
    frequent_values,
)
from modelvane.plans.quality.jobs import bootstrap_f1_intervals
from tests.support.brute_force import (
    load_daily_log,
    group_by_keys,
    has_valid_score,
    is_complete,
    fit_logistic_regression,
    to_matrix,
    only,
)
from tests.support.tables import assert_same_rows, load, collect_rows


def roc_auc(scores, labels) -> float:
    ranks = pd.Series(scores).rank().to_numpy()
    labels = np.array(labels)
    return (ranks[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


def test_preview_returns_subset_of_log_rows(spark, on_all_tables):
    def check(data_dir):
        preview = collect_rows(preview_log(spark, data_dir))
        log = load(data_dir, "inference_log")
        assert len(preview) == min(20, len(log))
        assert Counter(map(repr, preview)) <= Counter(map(repr, log))

    on_all_tables(check)


def test_approximate_percentile_rank_error_is_within_half_a_percent(
    spark, on_all_tables
):
    def check(data_dir):
        groups = defaultdict(list)
        for row in load_daily_log(data_dir):
            for model in (row[MODEL], ":all"):
                for key in (None, *SLICE_COLS):
                    groups[row["day"], model, key, row.get(key)].append(row)
        group_values = {
            (*key, name): to_matrix(rows, [name])[:, 0]
            for key, rows in groups.items()
            for name in CONTINUOUS_COLS
        }
        result = collect_rows(approx_profile_quantiles(spark, data_dir))
        assert len(result) == sum(len(values) > 0 for values in group_values.values())
        for row in result:
            values, estimates = group_values[tuple(row.values())[:5]], [
                row[name] for name in PERCENTILES
            ]
            assert row["n"] == len(values)
            assert (
                estimates == sorted(estimates)
                and values.min() <= estimates[0]
                and estimates[-1] <= values.max()
            )
            for estimate, probability in zip(estimates, PERCENTILES.values()):
                assert (values < estimate).sum() <= (probability + 0.005) * len(
                    values
                ) + 1
                assert (values <= estimate).sum() >= (probability - 0.005) * len(
                    values
                ) - 1

    on_all_tables(check)


def test_distinct_estimates_are_within_five_percent(spark, on_all_tables):
    def check(data_dir):
        windows = defaultdict(list)
        for row in load_daily_log(data_dir):
            day = row["day"]
            window_starts = {
                "1 day": day,
                "1 week": day - timedelta(day.weekday()),
                "1 month": day.replace(day=1),
            }
            for window in window_starts.items():
                windows[window].append(row)
        result = collect_rows(approx_distinct_rollup(spark, data_dir))
        assert len(result) == 3 * len(windows)
        for row in result:
            plays, name = (
                windows[row["granularity"], row["window_start"]],
                row["column_name"],
            )
            values = [play[name] for play in plays if play[name] is not None]
            assert row["distinct_estimate"] <= row["count"] == len(values)
            assert row["distinct_estimate"] == pytest.approx(
                len(set(values)), rel=0.05, abs=2
            )

    on_all_tables(check)


def test_frequent_values_includes_all_heavy_hitters_and_excludes_rare_values(
    spark, on_all_tables
):
    def check(data_dir):
        result = group_by_keys(
            collect_rows(frequent_values(spark, data_dir)), "day", "column_name"
        )
        for (day,), plays in group_by_keys(load_daily_log(data_dir), "day").items():
            for name in (PLAY, "sensor_id", *SLICE_COLS):
                counts = Counter(
                    str(play[name]) for play in plays if play[name] is not None
                )
                rows_by_value, n = {
                    row["value"]: row for row in result.pop((day, name), [])
                }, counts.total()
                assert {
                    value for value, count in counts.items() if count > 0.02 * n
                } <= rows_by_value.keys()
                for value, row in rows_by_value.items():
                    assert row["n"] == n and counts[value] >= 0.01 * n
                    assert abs(row["count_estimate"] - counts[value]) <= 0.01 * n
        assert not result

    on_all_tables(check)


def test_f1_intervals_match_reference_bootstrap(spark, on_all_tables):
    def f1_score(predicted, actual):
        return (
            2
            * (predicted * actual).sum(axis=-1)
            / np.maximum((predicted + actual).sum(axis=-1), 1)
        )

    def check(data_dir):
        binary_rows = [
            row
            for row in load_daily_log(data_dir)
            if {row[PREDICTION], row[LABEL]} <= {0, 1}
        ]
        groups = group_by_keys(binary_rows, "day", MODEL)
        result = collect_rows(bootstrap_f1_intervals(spark, data_dir))
        assert len(result) == len(groups)
        for row in result:
            predicted, actual = to_matrix(
                groups[row["day"], row[MODEL]], [PREDICTION, LABEL]
            ).T.astype(np.int8)
            assert (row["n"], row["f1"]) == (
                len(actual),
                pytest.approx(f1_score(predicted, actual)),
            )
            if row["n"] < 30:
                assert row["f1_low"] is None and row["f1_high"] is None
                continue
            indices = np.random.default_rng(0).integers(
                row["n"], size=(3_000, row["n"])
            )
            bounds = np.quantile(
                f1_score(predicted[indices], actual[indices]),
                [0.005, 0.06, 0.94, 0.995],
                method="inverted_cdf",
            )
            assert (
                bounds[0] <= row["f1_low"] <= bounds[1]
                and bounds[2] <= row["f1_high"] <= bounds[3]
            )
        assert_same_rows(bootstrap_f1_intervals(spark, data_dir), result, tolerance=0)

    on_all_tables(check)


def test_recalibration_minimizes_log_loss(spark, on_all_tables):
    def check(data_dir):
        valid_rows = [
            row
            for row in load(data_dir, "inference_log")
            if has_valid_score(row) and row[LABEL] in (0, 1)
        ]
        rows_by_model = group_by_keys(valid_rows, MODEL)
        result = collect_rows(recalibrate_scores(spark, data_dir))
        assert len(result) == len(rows_by_model)
        for row in result:
            p, y = to_matrix(rows_by_model[row[MODEL],], [SCORE, LABEL]).T
            p = np.clip(p, 0.0001, 0.9999)
            x = np.log(p / (1 - p))

            def log_loss(intercept, slope):
                return np.logaddexp(0, (1 - 2 * y) * (intercept + slope * x)).mean()

            assert (row["n"], row["log_loss_before"]) == (
                len(y),
                pytest.approx(log_loss(0, 1), rel=1e-9),
            )
            if (
                len(set(y)) < 2
                or x[y == 0].max() <= x[y == 1].min()
                or x[y == 1].max() <= x[y == 0].min()
            ):
                assert (row["intercept"], row["slope"], row["log_loss_after"]) == (
                    None,
                    None,
                    None,
                )
            else:
                min_loss = pytest.approx(
                    log_loss(*fit_logistic_regression(x, y)), rel=1e-9
                )
                assert (
                    row["log_loss_after"] == min_loss
                    and log_loss(row["intercept"], row["slope"]) == min_loss
                )

    on_all_tables(check)


def test_drift_classifier_auc_is_no_worse_than_best_single_feature(
    spark, on_all_tables
):
    def check(data_dir):
        complete_rows = filter(is_complete, load_daily_log(data_dir))
        plays = [
            row | {"is_after": row[TIME] >= datetime(2025, 5, 29)}
            for row in complete_rows
        ]
        result = collect_rows(drift_classifier(spark, data_dir))
        keys = (PLAY, MODEL, TIME, "is_after")
        assert_same_rows(
            [only(row, *keys) for row in result], [only(row, *keys) for row in plays]
        )
        labels = [row["is_after"] for row in plays]
        scores = [row["drift_score"] for row in result]
        if (
            min(
                len({row[PLAY] for row in plays if row["is_after"] == label})
                for label in (False, True)
            )
            < 100
        ):
            assert set(scores) <= {None}
            return
        best_feature_auc = max(
            abs(roc_auc(values, labels) - 0.5) + 0.5 for values in to_matrix(plays).T
        )
        tolerance = 0.02 + 1 / math.sqrt(min(Counter(labels).values()))
        assert 0 <= min(scores) and max(scores) <= 1
        assert (
            roc_auc(scores, [row["is_after"] for row in result])
            >= best_feature_auc - tolerance
        )

    on_all_tables(check)


def test_centroids_converge_and_shares_match_cluster_assignments(spark, on_all_tables):
    def check(data_dir):
        baseline = to_matrix(load(data_dir, "baseline_log"))
        result = group_by_keys(collect_rows(cluster_mix_drift(spark, data_dir)), "day")
        rows_by_day = (
            group_by_keys(filter(is_complete, load_daily_log(data_dir)), "day")
            if len(np.unique(baseline, axis=0)) >= 8
            else {}
        )
        assert result.keys() == rows_by_day.keys()
        for day, rows in result.items():
            rows.sort(key=lambda row: row["cluster_id"])
            centroids, stddev = np.array([row["centre"] for row in rows]), baseline.std(
                axis=0
            )

            def assign_clusters(values):
                points = (values - baseline.mean(axis=0)) / np.where(
                    np.ptp(baseline, axis=0) > 0, stddev, np.inf
                )
                return points, ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(
                    axis=1
                )

            (points, baseline_clusters), (_, day_clusters) = assign_clusters(
                baseline
            ), assign_clusters(to_matrix(rows_by_day[day]))
            assert [row["cluster_id"] for row in rows] == list(range(8))
            for cluster, row in enumerate(rows):
                assert (
                    np.linalg.norm(
                        points[baseline_clusters == cluster].mean(axis=0)
                        - centroids[cluster]
                    )
                    <= 0.1
                )
                assert row["baseline_share"] == pytest.approx(
                    (baseline_clusters == cluster).mean()
                )
                assert (row["day_rows"], row["share"]) == (
                    len(day_clusters),
                    pytest.approx((day_clusters == cluster).mean()),
                )

    on_all_tables(check)


def test_challenger_accuracy_is_no_worse_than_logistic_regression_on_true_features(
    spark, on_all_tables
):
    def check(data_dir):
        splits = group_by_keys(
            (
                row | {"later": row[TIME] >= datetime(2025, 6, 5)}
                for row in load_daily_log(data_dir)
            ),
            "later",
        )
        train_rows = [row for row in splits.get((False,), []) if row[LABEL] in (0, 1)]
        test_rows = splits.get((True,), [])
        result = collect_rows(train_challenger_model(spark, data_dir))
        keys = (PLAY, MODEL, TIME, PREDICTION, LABEL)
        assert_same_rows(
            [only(row, *keys) for row in result],
            [only(row, *keys) for row in test_rows],
        )
        if len({row[LABEL] for row in train_rows}) < 2:
            assert all(
                row["challenger_probability"] is None
                and row["challenger_prediction"] is None
                for row in result
            )
            return
        assert all(
            row["challenger_prediction"] == (0.5 <= row["challenger_probability"] <= 1)
            for row in result
        )
        columns = "hang_time", "fielder_start_distance", LABEL
        train_data = to_matrix(train_rows, columns)
        test_data = to_matrix(
            (row for row in test_rows if row[LABEL] in (0, 1)), columns
        )
        if not len(test_data):
            return
        intercept, *coefficients = fit_logistic_regression(
            train_data[:, :2], train_data[:, 2]
        )
        reference_accuracy = (
            (intercept + test_data[:, :2] @ coefficients >= 0) == test_data[:, 2]
        ).mean()
        eval_groups = group_by_keys(
            (
                row
                for row in test_rows
                if row[LABEL] in (0, 1) and is_complete(row, columns)
            ),
            *keys,
        )
        is_correct = [
            row["challenger_prediction"] == row[LABEL]
            for row in result
            if tuple(row.values())[:5] in eval_groups
        ]
        assert np.mean(is_correct) >= reference_accuracy - 0.01 - 1 / math.sqrt(
            len(test_data)
        )

    on_all_tables(check)
