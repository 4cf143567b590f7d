"""Tests for the tables that jobs persist, including reruns and recovery from interrupted runs."""

import re
from bisect import bisect
from datetime import datetime

import pytest

from modelvane.monitor import Monitor
from modelvane.operators.joins import BROADCAST_THRESHOLD_CONF
from modelvane.plans import equivalent_sql
from modelvane.plans.catch_model import LATER_LOAD_DATES, LOADED, LOG, TIME
from modelvane.plans.ingest import jobs as ingest
from modelvane.plans.logs import jobs as logs
from modelvane.plans.models import jobs as models
from modelvane.plans.monitors import jobs as monitors
from modelvane.session import MAX_OPEN_FILES_CONF, with_concurrent_writers
from modelvane.sources import merges
from modelvane.sources.partitioned import RewritableTable
from modelvane.sources.tables import PUBLISHED_FIELDS, SCHEMAS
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

CUTOFFS = [datetime.fromisoformat(cutoff) for cutoff in LATER_LOAD_DATES]


def list_table_names(namespace):
    return {
        table.name for table in namespace.spark.catalog.listTables(namespace.schema)
    }


def test_published_log_is_overwritten_and_readable_by_unqualified_name(
    spark, namespace, sample_dir, awkward_dir
):
    for data_dir in (sample_dir, awkward_dir):
        logs.publish_inference_log(spark, data_dir, schema=f" {namespace.schema} ")
    assert_same_rows(
        spark.table(LOG),
        [brute_force.only(row, *PUBLISHED_FIELDS) for row in load(awkward_dir, LOG)],
    )


def test_end_to_end_run_recovers_from_interruption(spark, namespace, awkward_dir):
    job = monitors.monitor_end_to_end
    with stopping_at(Monitor, "refresh_drift"):
        job(spark, awkward_dir, schema=namespace.schema)
    assert_same_rows(
        job(spark, awkward_dir, schema=namespace.schema),
        run_sql(awkward_dir, equivalent_sql(job)),
    )
    suffixes = "validation", "profile_metrics", "drift_metrics", "alerts", "monitor"
    assert list_table_names(namespace) == {
        LOG,
        *(f"{LOG}_{suffix}" for suffix in suffixes),
    }
    assert {row.alert for row in namespace.table(f"{LOG}_alerts").read().collect()} == {
        "accuracy",
        "prediction_drift",
    }


def test_invalid_monitors_are_reported_and_valid_monitors_are_saved(
    spark, namespace, sample_dir
):
    monitors.refresh_configured_monitors(spark, sample_dir, schema=namespace.schema)
    assert dict(namespace.table("rejected_monitors").read().collect()) == {
        "arc_by_league": "unknown column 'league'",
        "arc_by_inning": "unknown granularity '1 inning'",
        "steal_daily": "unknown table 'steal_log'",
    }
    assert "model_id" in namespace.table("arc_daily_profile_metrics").read().columns
    assert (
        not namespace.table("catch_long_run_profile_metrics")
        .read()
        .filter("log_type = 'BASELINE'")
        .isEmpty()
    )
    monitor_names = {
        name.removesuffix("_monitor")
        for name in list_table_names(namespace)
        if name.endswith("_monitor")
    }
    for name in monitor_names:
        drift_df = namespace.table(f"{name}_drift_metrics").read()
        monitored_columns = {
            row.column_name
            for row in drift_df.select("column_name").distinct().collect()
        }
        assert not monitored_columns & {
            "play_id",
            "sensor_id",
            "record_id",
            "scout_note",
        }
    assert len(monitor_names) == 5
    assert (
        not namespace.table("catch_long_run_drift_metrics")
        .read()
        .filter("drift_type = 'BASELINE'")
        .isEmpty()
    )


def test_incremental_refresh_resumes_and_skips_unaffected_partitions(
    spark, namespace, awkward_dir, tmp_path
):
    job = monitors.incremental_refresh
    with stopping_at(RewritableTable, "_drop_partitions", after=True):
        job(spark, awkward_dir, schema=namespace.schema)
    files_before = set(job(spark, awkward_dir, schema=namespace.schema).inputFiles())
    assert (
        set(job(spark, awkward_dir, schema=namespace.schema).inputFiles())
        == files_before
    )

    log_rows = load(awkward_dir, LOG)
    late_row = log_rows[0] | {TIME: datetime(2025, 5, 20), LOADED: datetime(2026, 1, 1)}
    updated_dir = write_tables(tmp_path, inference_log=[*log_rows, late_row])
    profile_df = job(spark, updated_dir, schema=namespace.schema, cutoffs=())
    rewritten_partitions = {
        re.search("partition_day=[^/]*", path)[0]
        for path in set(profile_df.inputFiles()) ^ files_before
    }
    assert rewritten_partitions == {"partition_day=2025-05-20"}
    expected = [
        row | {"last_load": 4} if row["day"].day == 20 else row
        for row in run_sql(updated_dir, equivalent_sql(job))
    ]
    assert_same_rows(profile_df, expected)


def test_incremental_refresh_includes_all_rows_arriving_between_runs(
    spark, namespace, awkward_dir, tmp_path
):
    job = monitors.incremental_refresh
    log_rows = sorted(load(awkward_dir, LOG), key=lambda row: row[LOADED])
    first_batch, second_batch, third_batch = (
        [row for row in log_rows if bisect(CUTOFFS, row[LOADED]) == i] for i in range(3)
    )
    tied_row, backdated_row = (
        row | {TIME: datetime(2025, 5, 26)} for row in (first_batch[-1], first_batch[0])
    )
    for i, rows in enumerate(
        [
            [],
            first_batch,
            [tied_row],
            [backdated_row],
            second_batch[:9],
            second_batch[9:],
            third_batch,
        ]
    ):
        write_parquet_file(
            tmp_path / "arriving" / f"{LOG}.parquet" / f"{i}.parquet", LOG, rows
        )
        profile_df = job(spark, f"{tmp_path}/arriving", schema=namespace.schema)
    combined_dir = write_tables(
        tmp_path / "whole", inference_log=[*log_rows, tied_row, backdated_row]
    )
    assert_same_rows(profile_df, run_sql(combined_dir, equivalent_sql(job)))


def test_incremental_drift_is_unaffected_by_batching_or_interruptions(
    spark, namespace, awkward_dir
):
    job = monitors.incremental_drift_refresh
    job_kwargs = {"schema": namespace.schema, "cutoffs": ["2025-05-29"]}
    with stopping_at(RewritableTable, "_drop_partitions", after=True):
        job(spark, awkward_dir, **job_kwargs)
    assert_same_rows(
        job(spark, awkward_dir, **job_kwargs), run_sql(awkward_dir, equivalent_sql(job))
    )


def test_reingesting_landing_lines_creates_no_duplicates(
    spark, namespace, awkward_dir, tmp_path
):
    lines = load(awkward_dir, "landing_lines")
    ingest.ingest_landing_lines(
        spark, write_tables(tmp_path, landing_lines=lines[::2]), schema=namespace.schema
    )
    expected = brute_force.ingest_landing_lines(awkward_dir)
    assert_same_rows(
        ingest.ingest_landing_lines(spark, awkward_dir, schema=namespace.schema),
        expected,
    )
    rejected_lines = [
        line | {"status": row["status"]}
        for line, row in zip(lines, expected)
        if row["status"] != "ok"
    ]
    assert_same_rows(
        namespace.table("rejected_lines").read().drop("partition_day"), rejected_lines
    )


@pytest.mark.parametrize(
    ("job", "corrections"),
    [
        (ingest.upsert_landed_plays, "landing_lines"),
        (ingest.merge_late_labels, "label_updates"),
    ],
)
@pytest.mark.parametrize("is_large", [False, True])
def test_merge_handles_reordering_replays_interruptions_and_new_log_rows(
    spark,
    namespace,
    awkward_dir,
    tmp_path,
    setting,
    monkeypatch,
    job,
    corrections,
    is_large,
):
    if is_large:
        setting(BROADCAST_THRESHOLD_CONF, "-1")
        monkeypatch.setattr(merges, "ROWS_PER_TASK", 20)
    log_rows = load(awkward_dir, LOG)
    correction_rows = load(awkward_dir, corrections)
    even_dir, odd_dir = (
        write_tables(
            tmp_path / str(i),
            inference_log=log_rows,
            **{corrections: correction_rows[i::2]},
        )
        for i in (0, 1)
    )
    job(
        spark,
        write_tables(
            tmp_path,
            inference_log=log_rows[::2],
            **{corrections: correction_rows[1::2]},
        ),
        schema=namespace.schema,
    )
    with stopping_at(RewritableTable, "_drop_partitions"):
        job(spark, even_dir, schema=namespace.schema)
    files_before = job(spark, even_dir, schema=namespace.schema).inputFiles()
    merged_df = job(spark, odd_dir, schema=namespace.schema)
    assert merged_df.inputFiles() == files_before
    sql = equivalent_sql(job)
    assert_same_rows(
        merged_df,
        (
            run_sql(awkward_dir, sql)
            if sql
            else brute_force.upsert_landed_plays(awkward_dir)
        ),
    )


@pytest.mark.parametrize("job", [ingest.upsert_landed_plays, ingest.merge_late_labels])
@pytest.mark.parametrize("broadcast_bytes", ["-1", "1000000"])
def test_merge_shuffles_log_once(
    spark, awkward_dir, setting, monkeypatch, job, broadcast_bytes
):
    def count_shuffles_per_log_scan(node, shuffle_count=0):
        if f"{LOG}.parquet" in node.simpleString(1_000):
            yield shuffle_count
        for i in range(node.children().size()):
            yield from count_shuffles_per_log_scan(
                node.children().apply(i),
                shuffle_count + (node.nodeName() == "Exchange"),
            )

    def replace_spy(table, df, marks):
        shuffle_counts.extend(
            count_shuffles_per_log_scan(
                df._jdf.queryExecution().executedPlan().initialPlan()
            )
        )
        return original_replace(table, df, marks)

    shuffle_counts = []
    original_replace = RewritableTable.replace
    monkeypatch.setattr(RewritableTable, "replace", replace_spy)
    setting(BROADCAST_THRESHOLD_CONF, broadcast_bytes)
    setting("spark.sql.maxMetadataStringLength", "1000")
    job(spark, awkward_dir)
    assert shuffle_counts == [1]


@pytest.mark.parametrize("job", [ingest.upsert_landed_plays, ingest.merge_late_labels])
@pytest.mark.parametrize(("broadcast_bytes", "shuffles"), [("-1", 1), ("1000000", 0)])
def test_merge_never_sorts_log_and_skips_repartition_when_files_are_large_enough(
    spark, awkward_dir, setting, monkeypatch, job, broadcast_bytes, shuffles
):
    def iter_log_scan_ancestors(node, ancestors=()):
        if f"{LOG}.parquet" in node.simpleString(1_000):
            yield from ancestors
        for i in range(node.children().size()):
            yield from iter_log_scan_ancestors(
                node.children().apply(i), (*ancestors, node.nodeName())
            )

    def replace_spy(table, df, marks):
        operators.extend(
            iter_log_scan_ancestors(
                df._jdf.queryExecution().executedPlan().initialPlan()
            )
        )
        return original_replace(table, df, marks)

    operators = []
    original_replace = RewritableTable.replace
    monkeypatch.setattr(RewritableTable, "replace", replace_spy)
    monkeypatch.setattr(merges, "MIN_FILE_ROWS", 2)
    monkeypatch.setattr(merges, "MATCHES_PER_TASK", 10)
    setting(BROADCAST_THRESHOLD_CONF, broadcast_bytes)
    setting("spark.sql.maxMetadataStringLength", "1000")
    merged_df = job(spark, awkward_dir)
    sql = equivalent_sql(job)
    assert (
        operators
        and "Sort" not in operators
        and operators.count("Exchange") == shuffles
    )
    assert_same_rows(
        merged_df,
        (
            run_sql(awkward_dir, sql)
            if sql
            else brute_force.upsert_landed_plays(awkward_dir)
        ),
    )


def test_unsorted_write_handles_many_partitions_and_preserves_session_state(
    spark, tmp_path
):
    df = spark.range(500, numPartitions=1).selectExpr("id", "int(id % 50) AS part")
    with_concurrent_writers(df).write.parquet(f"{tmp_path}/rows", partitionBy="part")
    assert_same_rows(spark.read.parquet(f"{tmp_path}/rows"), df)
    assert spark.conf.get(MAX_OPEN_FILES_CONF) == "0" and not spark.catalog.listTables(
        "global_temp", "unsorted_*"
    )


def test_label_merge_preserves_other_columns_and_saves_unmatched_updates(
    spark, namespace, awkward_dir
):
    ingest.merge_late_labels(spark, awkward_dir, schema=namespace.schema)
    log_rows = load(awkward_dir, LOG)
    merged_df = namespace.table("relabeled_log").read()
    assert_same_rows(
        merged_df.withColumn("actual_caught", merged_df.logged_label).select(
            *SCHEMAS[LOG]
        ),
        log_rows,
    )
    play_ids = {row["play_id"] for row in log_rows}
    unmatched_updates = [
        row
        for row in load(awkward_dir, "label_updates")
        if row["play_id"] not in play_ids
    ]
    assert_same_rows(
        namespace.table("unmatched_label_updates").read(), unmatched_updates
    )


def test_union_of_clean_and_quarantined_rows_equals_log(spark, namespace, awkward_dir):
    for _ in range(2):
        ingest.validate_and_quarantine(spark, awkward_dir, schema=namespace.schema)
    quarantined_df = (
        namespace.table("quarantined_log").read().drop("n_faults", "faults")
    )
    assert_same_rows(
        namespace.table("clean_log").read().union(quarantined_df),
        load(awkward_dir, LOG),
    )
    assert [
        row.column_name
        for row in namespace.table("unknown_column_rules").read().collect()
    ] == ["Fielder_Position"]


def test_healthy_baseline_contains_rows_from_healthy_days(spark, namespace, sample_dir):
    daily_rows = collect_rows(
        logs.build_healthy_baseline(spark, sample_dir, schema=namespace.schema)
    )
    healthy_days = {row["day"] for row in daily_rows if row["is_healthy"]}
    assert 0 < len(healthy_days) < len(daily_rows)
    v1_rows = [
        row
        for row in load(sample_dir, LOG)
        if row["model_version"] == "glove_v1" and row[TIME]
    ]
    expected = [row for row in v1_rows if row[TIME].date() in healthy_days]
    assert_same_rows(namespace.table("healthy_baseline").read(), expected)


def test_imputation_changes_only_flagged_rows(spark, namespace, awkward_dir):
    models.impute_hang_time(spark, awkward_dir, schema=namespace.schema)
    imputed_df = namespace.table("repaired_log").read()
    log_rows = load(awkward_dir, LOG)
    is_complete = brute_force.is_complete
    unchanged_rows = [
        row
        for row in log_rows
        if is_complete(row, ["hang_time"])
        or not is_complete(row, ["launch_angle", "launch_speed"])
    ]
    assert_same_rows(
        imputed_df.filter("NOT hang_time_filled").drop("hang_time_filled"),
        unchanged_rows,
    )
    assert imputed_df.filter(
        "hang_time_filled AND hang_time BETWEEN 1 AND 7"
    ).count() == len(log_rows) - len(unchanged_rows)
