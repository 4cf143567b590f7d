"""Compare every job that has an exact result with its SQL or brute-force reference implementation."""

import pytest

from modelvane.plans import all_jobs, equivalent_sql
from tests.support import brute_force
from tests.support.tables import assert_same_rows, collect_rows, run_sql

JOBS = all_jobs()


@pytest.mark.parametrize(
    "name", [name for name, job in JOBS.items() if equivalent_sql(job)]
)
def test_job_matches_equivalent_sql(spark, on_all_tables, name):
    job = JOBS[name]
    on_all_tables(
        lambda data_dir: assert_same_rows(
            job(spark, data_dir), run_sql(data_dir, equivalent_sql(job))
        )
    )


@pytest.mark.parametrize("name", [name for name in JOBS if hasattr(brute_force, name)])
def test_job_matches_brute_force(spark, on_all_tables, name):
    on_all_tables(
        lambda data_dir: assert_same_rows(
            JOBS[name](spark, data_dir), getattr(brute_force, name)(data_dir)
        )
    )


@pytest.mark.parametrize(
    ("name", "order"),
    [
        ("publish_inference_log", ["model_version"]),
        ("daily_model_trend", ["day"]),
        ("daily_data_quality", ["day"]),
        ("model_quality_history", ["window_start"]),
        ("column_profile_history", ["column_name", "window_start"]),
        ("drift_history", ["column_name", "window_start"]),
    ],
)
def test_reports_are_sorted(spark, awkward_dir, many_partitions, name, order):
    rows = collect_rows(JOBS[name](spark, awkward_dir))
    sort_keys = [
        [(row[column] is not None, row[column]) for column in order] for row in rows
    ]
    assert len(sort_keys) > 1 and sort_keys == sorted(sort_keys)
