"""Physical plan checks for performance problems that would not show up on small datasets."""

import re
from dataclasses import replace

import pytest

from modelvane.functions.windows import GRANULARITIES
from modelvane.learning.discriminant import cross_fitted_scores
from modelvane.monitor.metrics import drift_metrics, profile_metrics
from modelvane.plans import all_jobs
from modelvane.plans.catch_model import (
    DAILY_MONITOR,
    LOG,
    MEASUREMENT_COLS,
    PLAY,
    ROLLOUT_DATE,
    played_since,
)
from modelvane.plans.drills.scenario import synthetic_log
from modelvane.sources.json_lines import read_records
from modelvane.sources.tables import PREDICTION_FIELDS, read_table


@pytest.fixture
def plan_of(capsys, setting):
    """Return a function that renders a DataFrame's physical plan as text. Reused exchanges appear only once."""
    setting("spark.sql.adaptive.enabled", "false")
    setting("spark.sql.maxMetadataStringLength", "1000")

    def explain(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def assert_reads_each_measurement_once(plan, tables):
    fields = re.findall(
        r"(\w+):", ",".join(re.findall(r"ReadSchema: struct<(.*)>", plan))
    )
    assert {fields.count(name) for name in MEASUREMENT_COLS} == {
        tables
    } and PLAY not in fields


# Drift metrics scan the categorical and continuous columns separately.
@pytest.mark.parametrize(
    ("metrics", "scans"), [(profile_metrics, 1), (drift_metrics, 2)]
)
def test_metrics_scan_columns_once_and_aggregate_before_shuffle(
    spark, sample_dir, plan_of, metrics, scans
):
    spec = replace(
        DAILY_MONITOR,
        granularities=GRANULARITIES,
        slices=["stadium", "sensor_id", "sensor_id < 0"],
    )
    plan = plan_of(metrics(read_table(spark, sample_dir, LOG), spec))
    assert_reads_each_measurement_once(plan, tables=1)
    assert (
        plan.count("FileScan")
        == plan.count("PushedFilters: [IsNotNull(event_timestamp)]")
        == scans
    )
    assert all(
        "partial_count" in fragment[fragment.rindex("Exchange") :]
        for fragment in plan.split("FileScan")[:-1]
    )
    assert not re.search("Python|Pandas|Join", plan)


def test_baseline_and_consecutive_drift_share_their_scans(spark, sample_dir, plan_of):
    log_df = read_table(spark, sample_dir, LOG)
    baseline_df = read_table(spark, sample_dir, "baseline_log")
    plan = plan_of(drift_metrics(log_df, DAILY_MONITOR, baseline_df))
    assert_reads_each_measurement_once(plan, tables=2)
    assert plan.count("FileScan") == 4 and not re.search("Cartesian|NestedLoop", plan)


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("log_health_check", 3),
        ("category_frequencies", 6),
        ("numeric_histograms", 9),
        ("confusion_matrix", 6),
        ("profile_granularities", 6),
        ("threshold_sweep", 3),
        ("paired_model_comparison", 5),
        ("frequent_values", 5),
    ],
)
def test_job_scans_once_and_prunes_unused_columns(
    spark, sample_dir, plan_of, name, columns
):
    (fields,) = re.findall(
        r"ReadSchema: struct<(.*)>", plan_of(all_jobs()[name](spark, sample_dir))
    )
    assert len(fields.split(",")) == columns


def test_synthetic_log_needs_no_shuffle(spark, plan_of):
    assert "Exchange" not in plan_of(synthetic_log(spark, 10**12))


def test_large_projections_stay_under_jit_method_size_limit(spark, sample_dir, plan_of):
    log_df = read_table(spark, sample_dir, LOG)
    lines_df = read_table(spark, sample_dir, "landing_lines")
    for df in (
        synthetic_log(spark, 1_000),
        read_records(lines_df, "body", PREDICTION_FIELDS, [PLAY]),
        cross_fitted_scores(
            log_df, MEASUREMENT_COLS, played_since(ROLLOUT_DATE), PLAY, "score"
        ).select("score"),
        drift_metrics(log_df, DAILY_MONITOR),
    ):
        assert (
            max(
                map(int, re.findall(r"maxMethodCodeSize:(\d+)", plan_of(df, "codegen")))
            )
            < 8_000
        )
