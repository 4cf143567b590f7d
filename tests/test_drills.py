"""Tests for synthetic data and fault injection: distributions, reproducibility, and detection by a monitor."""

import math
from collections import Counter
from datetime import date, datetime, timedelta
from itertools import accumulate
from statistics import NormalDist

import numpy as np
import pytest

from modelvane.monitor import Monitor, alerts, history
from modelvane.plans.catch_model import (
    DAILY_MONITOR,
    LABEL,
    MODEL,
    PLAY,
    PREDICTION,
    SCORE,
    TIME,
)
from modelvane.plans.drills import jobs, scenario
from modelvane.plans.logs.publishing import publish_log
from modelvane.sources.tables import PUBLISHED_FIELDS
from tests.support.brute_force import has_valid_score, to_matrix
from tests.support.tables import assert_same_rows, load, collect_rows, write_tables


def assert_matches_cdf(values, cdf, points):
    empirical_cdf = (np.array(values)[:, None] <= np.array(points)).mean(axis=0)
    assert np.abs(empirical_cdf - [cdf(x) for x in points]).max() < 3 / math.sqrt(
        len(values)
    )


def assert_rate(flags, rate):
    assert (
        abs(sum(flags) - rate * len(flags))
        <= 5 * math.sqrt(len(flags) * rate * (1 - rate)) + 1
    )


def join_with_baseline(spark, job, data_dir):
    """Run the job and pair each output row with its source baseline row."""
    baseline = {row[PLAY]: row for row in load(data_dir, "baseline_log")}
    result = collect_rows(job(spark, data_dir))
    assert sorted(row[PLAY] for row in result) == sorted(baseline)
    return [(row, baseline[row[PLAY]]) for row in result]


@pytest.fixture(scope="module")
def large_dir(tmp_path_factory, awkward_dir):
    """Replicate the edge-case baseline and generate enough trajectory IDs to estimate proportions."""
    plays = [
        row | {PLAY: f"{row[PLAY]}-{copy}"}
        for row in load(awkward_dir, "baseline_log")
        for copy in range(50)
    ]
    records = [{"record_id": record_id} for record_id in [*range(-5, 20_000), 7, 7]]
    return write_tables(
        tmp_path_factory.mktemp("large"), baseline_log=plays, trajectory_log=records
    )


def test_monitor_detects_injected_faults_in_synthetic_log(spark, namespace):
    monitor = Monitor(namespace, DAILY_MONITOR)
    v1, v2 = (
        publish_log(scenario.synthetic_log(spark, 120_000), monitor.source)
        .orderBy(MODEL)
        .collect()
    )
    assert (v1.avg_launch_speed, v2.avg_launch_speed) == pytest.approx(
        (88, 92), abs=0.5
    )
    assert (v1.pred_catch_rate, v2.pred_catch_rate) == pytest.approx(
        (0.62, 0.83), abs=0.02
    )
    assert (v1.actual_catch_rate, v2.actual_catch_rate) == pytest.approx(
        (0.61, 0.61), abs=0.02
    )
    assert (v1.accuracy, v2.accuracy) == pytest.approx((0.94, 0.76), abs=0.02)

    monitor.refresh()
    profiles = collect_rows(
        history.profile_history(
            monitor.profile.read(), MODEL, ["hang_time"], overall_only=True
        )
    )
    assert len(profiles) == 35
    assert {
        row["window_start"]: round(row["percent_null"], -1)
        for row in profiles
        if row["percent_null"]
    } == {datetime(2025, 6, 4): 40}
    drift = history.drift_history(
        monitor.drift.read(),
        MODEL,
        ["launch_speed", PREDICTION, LABEL],
        overall_only=True,
    )
    drifted = [
        (row["column_name"], row["window_start"])
        for row in collect_rows(drift)
        if row["js_distance"] > 0.1
    ]
    assert drifted == [
        ("launch_speed", datetime(2025, 5, 29)),
        (PREDICTION, datetime(2025, 5, 29)),
    ]
    assert (
        alerts.standard_alerts(monitor, 0.85, 0.1)
        .filter("alert = 'accuracy'")
        .first()
        .triggered
    )


def test_generated_log_respects_settings(spark, sample_dir):
    settings = {
        "rows": 30_000,
        "start": "2030-01-01",
        "days": 3,
        "change_day": 2,
        "bad_day": 0,
    }
    log_df = jobs.generate_inference_log(spark, sample_dir, **settings)
    assert dict(log_df.dtypes) == PUBLISHED_FIELDS
    rows = collect_rows(log_df)
    assert sorted(row[PLAY] for row in rows) == [f"PLAY-{i:07}" for i in range(30_000)]
    assert {(row[TIME].day, row[TIME].second, row[MODEL]) for row in rows} == {
        (1, 0, "v1"),
        (2, 0, "v1"),
        (3, 0, "v2"),
    }
    assert {row[TIME].day for row in rows if row["hang_time"] is None} == {1}
    assert all(
        row[PREDICTION] == (row[SCORE] >= 0.5) and row[SCORE] == round(row[SCORE], 4)
        for row in rows
    )
    assert_rate([row["launch_angle"] == -15 for row in rows if row[TIME].day == 1], 0.1)
    for stadium, percent in scenario.STADIUM_WEIGHTS.items():
        assert_rate([row["stadium"] == stadium for row in rows], percent / 100)
    expected_dist = NormalDist(3.2 * 48 + 1.5 * 25, math.hypot(3.2 * 12, 1.5 * 12, 25))
    assert_matches_cdf(
        [row["hit_distance"] for row in rows],
        expected_dist.cdf,
        np.arange(100.5, 300, 10),
    )
    assert_matches_cdf(
        [row["spray_angle"] for row in rows],
        NormalDist(0, 20).cdf,
        np.arange(-49.95, 50, 10),
    )


def test_generated_log_depends_only_on_seed_and_defaults_to_input_row_count(
    spark, sample_dir
):
    rows = collect_rows(jobs.generate_inference_log(spark, sample_dir, seed=5))
    assert len(rows) == len(load(sample_dir, "inference_log"))
    first_rows = sorted(rows, key=lambda row: row[PLAY])[:50]
    assert collect_rows(scenario.synthetic_log(spark, 50, seed=5)) == first_rows
    assert collect_rows(scenario.synthetic_log(spark, 50, seed=6)) != first_rows


def test_synthetic_columns_match_distributions_and_are_uncorrelated(spark, large_dir):
    rows = collect_rows(jobs.add_synthetic_columns(spark, large_dir))
    assert len(rows) == 20_007 and len({tuple(row.values()) for row in rows}) == 20_005
    values = to_matrix(
        rows, ["u", "day_index", "angle", "speed", "hang", "start_distance"]
    )
    u, day, angle, speed, hang, distance = values.T
    position = [list(scenario.POSITION_WEIGHTS).index(row["position"]) for row in rows]
    assert len(values) == len(rows) and (
        speed.min(),
        speed.max(),
        hang.min(),
        distance.max(),
    ) == (50, 120, 1, 130)
    assert_matches_cdf(u, lambda x: x, np.linspace(0, 1, 50))
    assert_matches_cdf(day, lambda x: (x + 1) / 35, range(35))
    assert_matches_cdf(angle, NormalDist(25, 12).cdf, range(-20, 70))
    assert_matches_cdf(speed, NormalDist(88, 12).cdf, range(50, 120))
    assert_matches_cdf(
        hang, NormalDist(2.82, math.hypot(0.72, 0.18, 0.4)).cdf, np.arange(1, 7, 0.1)
    )
    assert_matches_cdf(
        np.log(distance), NormalDist(3.2, 0.5).cdf, np.arange(1, 4.8, 0.1)
    )
    assert_matches_cdf(
        position,
        lambda x: list(accumulate(scenario.POSITION_WEIGHTS.values()))[x] / 100,
        range(9),
    )
    correlations = np.corrcoef([u, day, angle, speed, distance, position]) - np.eye(6)
    assert np.abs(correlations).max() < 5 / math.sqrt(len(rows))


def test_scenario_timestamps_are_uniform_and_tagged_by_day(spark, large_dir):
    rows = [
        row
        for row, _ in join_with_baseline(spark, jobs.retime_into_scenario, large_dir)
    ]
    for row in rows:
        day = (row["scenario_time"] - datetime(2025, 5, 7)) // timedelta(days=1)
        assert list(row.values())[2:] == [
            day,
            day >= 22,
            "v2" if day >= 22 else "v1",
            day == 28,
        ]
    assert {row["day_index"] for row in rows} == set(range(35))
    assert_matches_cdf(
        [row["day_index"] for row in rows], lambda x: (x + 1) / 35, range(35)
    )
    assert_matches_cdf(
        [row["scenario_time"].hour for row in rows], lambda x: (x + 1) / 24, range(24)
    )
    assert_matches_cdf(
        [row["scenario_time"].minute for row in rows], lambda x: (x + 1) / 60, range(60)
    )


def test_label_noise_flips_only_binary_labels(spark, large_dir):
    pairs = join_with_baseline(spark, jobs.inject_label_noise, large_dir)
    for row, source in pairs:
        assert row["new_label"] == (
            1 - source[LABEL] if row["is_flipped"] else source[LABEL]
        )
        assert row["is_flipped"] is False or source[LABEL] in (0, 1)
    for label in (0, 1):
        assert_rate(
            [row["is_flipped"] for row, _ in pairs if row[LABEL] == label], 0.05
        )


def test_score_bias_shifts_logit_starting_at_change_point(spark, large_dir):
    pairs = join_with_baseline(spark, jobs.inject_score_bias, large_dir)
    assert_matches_cdf(
        [row["noise"] for row, _ in pairs],
        NormalDist(0, 0.1).cdf,
        np.arange(-0.3, 0.3, 0.01),
    )
    for row, source in pairs:
        assert row["is_biased"] is (
            source[TIME] is not None and source[TIME] >= datetime(2025, 4, 23)
        )
        if not has_valid_score(source):
            assert row["new_probability"] is None and row["new_prediction"] is None
            continue
        p = min(max(source[SCORE], 0.0001), 0.9999)
        odds = p / (1 - p) * math.exp(row["noise"] + 1.2 * row["is_biased"])
        assert row["new_probability"] == round(odds / (1 + odds), 4)
        assert row["new_prediction"] == (row["new_probability"] >= 0.5)


def test_bad_batch_affects_only_one_day(spark, large_dir):
    pairs = join_with_baseline(spark, jobs.inject_bad_batch, large_dir)
    for row, source in pairs:
        assert row["in_batch"] is (
            source[TIME] is not None and source[TIME].date() == date(2025, 4, 26)
        )
        assert repr(row["hang_time"]) == repr(
            None if row["is_blanked"] else source["hang_time"]
        )
        assert repr(row["launch_angle"]) == repr(
            -15.0 if row["is_corrupted"] else source["launch_angle"]
        )
    flag_counts = Counter(
        (row["in_batch"], row["is_blanked"], row["is_corrupted"]) for row, _ in pairs
    )
    assert {flags for flags in flag_counts if not flags[0]} == {(False, False, False)}
    batch_flags = [flags[1:] for flags in flag_counts.elements() if flags[0]]
    assert_rate([blanked for blanked, _ in batch_flags], 0.4)
    assert_rate([corrupted for _, corrupted in batch_flags], 0.1)
    assert_rate([all(flags) for flags in batch_flags], 0.04)


@pytest.mark.parametrize(
    "job",
    [
        jobs.retime_into_scenario,
        jobs.inject_label_noise,
        jobs.inject_score_bias,
        jobs.inject_bad_batch,
    ],
)
def test_random_values_are_independent_of_row_order_and_other_rows(
    spark, awkward_dir, tmp_path, job
):
    subset = load(awkward_dir, "baseline_log")[::-3]
    subset_ids = {row[PLAY] for row in subset}
    expected = [
        row for row in collect_rows(job(spark, awkward_dir)) if row[PLAY] in subset_ids
    ]
    assert_same_rows(
        job(spark, write_tables(tmp_path, baseline_log=subset)), expected, tolerance=0
    )
