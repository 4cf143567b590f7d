"""Monitor lifecycle tests across multiple jobs and processes, using each table's actual schema."""

import json
import subprocess
import sys
from dataclasses import replace
from datetime import datetime, timedelta
from pathlib import Path
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql import functions as F

from modelvane.cli import main
from modelvane.monitor import InvalidMonitor, Monitor, alerts, commands
from modelvane.monitor.revision import Revision
from modelvane.plans import all_jobs, equivalent_sql
from modelvane.plans.catch_model import (
    BASELINE_LOG,
    CONTINUOUS_COLS,
    DAILY_MONITOR,
    LABEL,
    LOADED,
    LOG,
    MODEL,
    TIME,
)
from modelvane.plans.lifecycle.jobs import CORRECTED_LOG
from modelvane.sources.partitioned import AppendOnlyTable
from modelvane.sources.tables import SCHEMAS, read_table
from tests.support import brute_force
from tests.support.faults import stopping_at
from tests.support.tables import (
    assert_same_rows,
    load,
    collect_rows,
    run_sql,
    write_parquet_file,
    write_tables,
)

JOBS = all_jobs()

SHARED_STATE_JOBS = """refresh_baseline_drift profile_baseline prediction_drift_alert accuracy_alert class_score_history
    refresh_drift_metrics refresh_profile_metrics""".split()

# Runs jobs in a separate process, with an in-memory catalog that is discarded on exit.
SUBPROCESS_SCRIPT = """
import sys
from modelvane.cli import main

folder, run, *names = sys.argv[1:]
options = ["--master", "local[2]", "--conf", f"spark.sql.warehouse.dir={folder}/warehouse"]
options += ["--conf", "spark.sql.shuffle.partitions=2", "--conf", f"spark.checkpoint.dir={folder}/shared"]
for name in names:
    main(["run", name, f"{folder}/tables", f"schema={name}", "--output", f"{folder}/{run}/{name}", *options])
main(["run", "log_health_check", f"catalog:{names[0]}", "--output", f"{folder}/{run}/health", *options])
"""


def list_table_names(namespace):
    return {
        table.name for table in namespace.spark.catalog.listTables(namespace.schema)
    }


def write_modified_tables(spark, source_dir, target_dir, **transforms):
    """Transform each named table from `source_dir`, write it to `target_dir`, and return that directory's path."""
    for name, transform in transforms.items():
        transform(read_table(spark, source_dir, name)).write.parquet(
            f"{target_dir}/{name}.parquet"
        )
    return str(target_dir)


@pytest.mark.parametrize(
    "order", [SHARED_STATE_JOBS, SHARED_STATE_JOBS[::-1]], ids=["forward", "backward"]
)
def test_jobs_sharing_a_schema_preserve_existing_metrics(
    spark, namespace, awkward_dir, order
):
    for name in order:
        JOBS[name](spark, awkward_dir, schema=namespace.schema)
    for name in (
        "baseline_drift_alert",
        "accuracy_alert",
        "prediction_drift_alert",
        "class_score_history",
    ):
        result_df = JOBS[name](
            spark, "no tables are here", schema=namespace.schema, refresh=False
        )
        assert_same_rows(result_df, run_sql(awkward_dir, equivalent_sql(JOBS[name])))
    baseline_count = (
        Monitor.load(namespace, LOG)
        .profile.read()
        .filter("log_type = 'BASELINE'")
        .count()
    )
    assert baseline_count == len(
        run_sql(awkward_dir, equivalent_sql(JOBS["profile_baseline"]))
    )


def test_reading_undefined_monitor_raises_lookup_error(spark, namespace, awkward_dir):
    with pytest.raises(LookupError, match="no monitor named 'inference_log'"):
        JOBS["accuracy_alert"](
            spark, awkward_dir, schema=namespace.schema, refresh=False
        )


@pytest.mark.parametrize(
    "name",
    [
        "refresh_profile_metrics",
        "monitor_end_to_end",
        "accuracy_alert",
        "percentile_history",
        "refresh_baseline_drift",
    ],
)
def test_jobs_reject_missing_column_before_any_write(
    spark, namespace, awkward_dir, tmp_path, name
):
    uses_baseline = name == "refresh_baseline_drift"
    transform_log = (
        (lambda df: df)
        if uses_baseline
        else (lambda df: df.withColumnRenamed(LABEL, "outcome"))
    )
    data_dir = write_modified_tables(
        spark,
        awkward_dir,
        tmp_path,
        inference_log=transform_log,
        baseline_log=lambda df: df.drop("hang_time"),
    )
    with pytest.raises(
        InvalidMonitor,
        match="baseline: unknown column 'hang_time'" if uses_baseline else LABEL,
    ):
        JOBS[name](spark, data_dir, schema=namespace.schema)
    assert not list_table_names(namespace)


def test_mixed_type_profile_handles_added_and_removed_columns(
    spark, awkward_dir, tmp_path
):
    column_mapping = {"spin_rpm": "humidity"}
    data_dir = write_modified_tables(
        spark,
        awkward_dir,
        tmp_path,
        trajectory_log=lambda df: df.withColumnsRenamed(column_mapping),
    )
    column_names = {
        row.column_name
        for row in JOBS["profile_mixed_types"](spark, data_dir).collect()
    }
    assert "humidity" in column_names and "spin_rpm" not in column_names


def test_cli_manages_monitor_on_custom_table(
    spark, namespace, awkward_dir, monkeypatch
):
    def run_job(job_name, *args):
        return main(["run", job_name, f"schema={namespace.schema}", *args])

    def get_monitored_columns():
        return {
            row.column_name
            for row in namespace.table("mine_drift_metrics").read().collect()
        }

    monkeypatch.setattr("modelvane.cli.build_session", lambda *_: spark)
    log_df = read_table(spark, awkward_dir, LOG)
    custom_df = log_df.selectExpr(
        f"{TIME} AS at", "predicted_caught AS guess", f"{LABEL} AS truth"
    )
    custom_df.write.saveAsTable(f"{namespace}.mine")
    spec = {
        "table": "mine",
        "timestamp_col": "at",
        "prediction_col": "guess",
        "label_col": "truth",
    }
    for name in ("mine", "other"):
        run_job("define_monitor", f"spec={json.dumps(spec | {'name': name})}")
    run_job("refresh_monitor", "name=mine", "loaded_col=at")
    assert get_monitored_columns() == {"guess", "truth"}
    assert (
        run_job(
            "alert_on_monitor",
            "name=mine",
            "min_accuracy=1.1",
            "--fail-if",
            "triggered",
        )
        == 3
    )

    custom_df.withColumn("added", F.lit(1.5)).write.saveAsTable(
        f"{namespace}.mine", mode="overwrite"
    )
    JOBS["drift_history"](
        spark,
        f"catalog:{namespace.schema}",
        schema=namespace.schema,
        spec={"name": "mine"},
    )
    assert get_monitored_columns() == {"guess", "truth", "added"}
    with pytest.raises(InvalidMonitor, match="unknown column 'region'"):
        run_job("edit_monitor", "name=mine", 'changes={"slices": ["region"]}')
    assert not Monitor.load(namespace, "mine").spec.slices

    for _ in range(2):
        run_job("delete_monitor", "name=mine")
    assert list_table_names(namespace) == {"mine", "other_monitor"}
    run_job("delete_monitor", "name=other", "drop_source=true")
    assert not list_table_names(namespace)


def test_delete_monitor_drops_alert_and_validation_tables(
    spark, namespace, awkward_dir
):
    JOBS["monitor_end_to_end"](
        spark,
        awkward_dir,
        schema=namespace.schema,
        spec={"baseline_table": BASELINE_LOG},
    )
    alert_types = {
        row.alert
        for row in commands.alert_on_monitor(
            spark, schema=namespace.schema, name=LOG
        ).collect()
    }
    assert alert_types == {"accuracy", "prediction_drift", "baseline_drift"}
    assert [
        commands.delete_monitor(spark, schema=namespace.schema, name=LOG).count()
        for _ in range(2)
    ] == [5, 0]
    assert list_table_names(namespace) == {LOG, BASELINE_LOG}


def test_lifecycle_job_rereads_only_changed_tables(spark, namespace, awkward_dir):
    def alert_and_append(*args, **kwargs):
        original_alert(*args, **kwargs)
        source = AppendOnlyTable.by_day_of(namespace.table("rehearsal_log"), TIME)
        source.append(read_table(spark, awkward_dir, LOG).limit(1))

    job = JOBS["saved_monitor_lifecycle"]
    original_alert = commands.alert_on_monitor
    df_class = type(spark.range(0))
    with (
        patch.object(commands, "alert_on_monitor", alert_and_append),
        patch.object(
            df_class, "count", autospec=True, side_effect=df_class.count
        ) as count_spy,
        patch.object(
            alerts, "latest_accuracy", wraps=alerts.latest_accuracy
        ) as accuracy_spy,
    ):
        report_df = job(spark, awkward_dir, schema=namespace.schema)
    # The log is counted after each of its three writes. Accuracy is read after three refreshes and once by the alert.
    assert (count_spy.call_count, accuracy_spy.call_count) == (3, 4)
    expected = run_sql(awkward_dir, equivalent_sql(job))
    for row in expected:
        row["source_rows"] += row["stage"] in ("alerted", "deleted")
    assert_same_rows(report_df, expected)


def test_monitors_table_by_path_without_copying(spark, namespace, awkward_dir):
    spec = replace(
        DAILY_MONITOR,
        table=f"{awkward_dir}/{LOG}.parquet",
        name="there",
        granularities=["1 hour", "1 day"],
    )
    result_df = JOBS["monitor_own_table"](
        spark, "elsewhere", schema=namespace.schema, spec=spec, copy=False
    )
    assert result_df.dtypes[:3] == [
        ("window_start", "timestamp"),
        ("granularity", "string"),
        (MODEL, "string"),
    ]
    assert list_table_names(namespace) == {
        "there_monitor",
        "there_profile_metrics",
        "there_drift_metrics",
    }


def test_saved_percentiles_are_within_their_error_bound(spark, on_all_tables):
    def check_percentiles(data_dir):
        groups = {}
        for row in brute_force.load_daily_log(data_dir):
            day = datetime.combine(row["day"], datetime.min.time())
            for window in (("1 day", day), ("1 week", day - timedelta(day.weekday()))):
                for key in (
                    (*window, model, name)
                    for model in (row[MODEL], ":all")
                    for name in CONTINUOUS_COLS
                ):
                    if brute_force.is_finite(row[key[-1]]):
                        groups.setdefault(key, []).append(row[key[-1]])
        rows = {
            tuple(row.values())[:4]: row
            for row in collect_rows(JOBS["percentile_history"](spark, data_dir))
        }
        assert rows.keys() == groups.keys() and list(rows) == sorted(
            rows, key=lambda key: (key[3], key[1])
        )
        for (granularity, start, *series_key), row in rows.items():
            values = np.array(groups[granularity, start, *series_key])
            previous_row = rows.get(
                (
                    granularity,
                    start - timedelta(1 if granularity == "1 day" else 7),
                    *series_key,
                )
            )
            assert row["n"] == len(values) and row["p50_shift"] == (
                previous_row and row["p50"] - previous_row["p50"]
            )
            for percentile in (5, 25, 50, 75, 95):
                estimate = row[f"p{percentile:02}"]
                rank = percentile / 100 * len(values)
                tolerance = 0.005 * len(values) + 1
                assert (values < estimate).sum() <= rank + tolerance and (
                    values <= estimate
                ).sum() >= rank - tolerance

    on_all_tables(check_percentiles)


@pytest.mark.parametrize(
    "distance", [200, 1e6], ids=["within the bins", "moves the bins"]
)
def test_nightly_corrections_match_full_refresh(
    spark, namespace, awkward_dir, tmp_path, distance
):
    play = {
        "play_id": "new",
        MODEL: "glove_v1",
        TIME: "2025-05-31T12:00:00Z",
        "hit_distance": distance,
    }
    line = {"line_id": 1, "received_at": datetime(2025, 7, 1), "body": json.dumps(play)}
    label_update = {"update_id": 1, "labeled_at": datetime(2025, 7, 1), LABEL: 1}
    label_updates = [
        label_update | {"play_id": play_id} for play_id in ("new", "unknown")
    ]
    data_dir = write_tables(
        tmp_path,
        inference_log=load(awkward_dir, LOG),
        landing_lines=[line],
        label_updates=label_updates,
    )
    job = JOBS["nightly_corrections_run"]
    with stopping_at(Revision, "apply", call=3):
        job(spark, data_dir, schema=namespace.schema)
    monitor = Monitor.load(namespace, CORRECTED_LOG)
    partitions_before = monitor.profile.folders()
    assert_same_rows(
        job(spark, data_dir, schema=namespace.schema),
        brute_force.nightly_corrections_run(data_dir),
    )
    assert {
        month
        for month, _ in partitions_before.items() ^ monitor.profile.folders().items()
    } == {"2025-05-01"}
    assert [
        row.play_id
        for row in monitor.source.beside("unmatched_labels").read().collect()
    ] == ["unknown"]
    assert {
        row.partition_day for row in monitor.source.beside("plays").read().collect()
    } == {"2025-05-31"}
    assert monitor.source.read().count() == len(load(data_dir, LOG)) + 1

    full_monitor = replace(monitor, spec=replace(monitor.spec, name="full"))
    full_monitor.refresh()
    assert_same_rows(monitor.profile.read(), full_monitor.profile.read())
    flatten_exprs = "* EXCEPT (chi_squared_test)", "chi_squared_test.*"
    assert_same_rows(
        monitor.drift.read().selectExpr(*flatten_exprs),
        full_monitor.drift.read().selectExpr(*flatten_exprs),
    )


def test_jobs_resume_in_a_new_process(spark, awkward_dir, tmp_path):
    job_names = ["publish_inference_log", "incremental_refresh", "merge_late_labels"]
    job_names += ["stream_daily_profile", "stream_ingest_once"]
    for table in SCHEMAS.keys() - {LOG}:
        write_parquet_file(
            tmp_path / "tables" / f"{table}.parquet", table, load(awkward_dir, table)
        )
    log_rows = sorted(load(awkward_dir, LOG), key=lambda row: row[LOADED])
    for run_id, rows in enumerate((log_rows[:700], log_rows[700:])):
        write_parquet_file(
            tmp_path / "tables" / f"{LOG}.parquet" / f"{run_id}.parquet", LOG, rows
        )
        command = [
            sys.executable,
            "-c",
            SUBPROCESS_SCRIPT,
            str(tmp_path),
            str(run_id),
            *job_names,
        ]
        result = subprocess.run(
            command,
            cwd=Path(__file__).parents[1],
            capture_output=True,
            text=True,
            timeout=600,
        )
        assert result.returncode == 0, result.stderr[-3_000:]
    for output_dir, name in zip(
        [*job_names, "health"], [*job_names, "log_health_check"]
    ):
        assert_same_rows(
            spark.read.parquet(f"{tmp_path}/1/{output_dir}"),
            run_sql(awkward_dir, equivalent_sql(JOBS[name])),
        )
