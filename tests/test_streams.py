"""Streaming output must not depend on arrival order, micro-batch boundaries or restarts."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from modelvane.plans import equivalent_sql
from modelvane.plans.catch_model import LOG, TIME
from modelvane.plans.streams import jobs
from modelvane.sources import partitioned
from modelvane.sources.partitioned import AppendOnlyTable, RewritableTable
from modelvane.sources.tables import SCHEMAS
from modelvane.streaming.sinks import (
    DEFAULT_STATE_PARTITIONS,
    STATE_PARTITIONS_CONF,
    small_state_session,
)
from tests.support.faults import stopping_at
from tests.support.tables import (
    assert_same_rows,
    load,
    collect_rows,
    run_sql,
    write_parquet_file,
    write_tables,
)

STREAMING_TABLES = (LOG, "label_updates")


# Each failure is injected in the second micro-batch, after rows are written but before Spark commits the batch.
@pytest.mark.parametrize(
    ("job", "method", "call"),
    [
        (jobs.stream_ingest_once, "append_new", 2),
        (jobs.stream_daily_profile, "_drop_partitions", 2),
        (jobs.stream_accuracy_alerts, "upsert", 2),
        (jobs.stream_prediction_drift, "upsert", 3),
        (jobs.stream_baseline_drift, "_add_partitions", 6),
        (jobs.stream_label_join, "append_new", 5),
        (jobs.stream_fault_bursts, "_drop_partitions", 2),
    ],
)
def test_stream_recovers_and_ingests_late_files(
    spark, namespace, awkward_dir, tmp_path, job, method, call
):
    def write_input_files(part):
        for offset, table in enumerate(STREAMING_TABLES):
            rows = load(awkward_dir, table)[(part + offset) % 3 :: 3]
            write_parquet_file(
                tmp_path / f"{table}.parquet" / f"{part}.parquet", table, rows
            )

    for table in SCHEMAS.keys() - STREAMING_TABLES:
        write_parquet_file(
            tmp_path / f"{table}.parquet", table, load(awkward_dir, table)
        )
    write_input_files(0)
    write_input_files(1)
    with stopping_at(
        AppendOnlyTable if method == "append_new" else RewritableTable,
        method,
        call,
        after=True,
    ):
        job(spark, str(tmp_path), schema=namespace.schema, files_per_batch=1)
    write_input_files(2)
    result_df = job(spark, str(tmp_path), schema=namespace.schema, files_per_batch=1)
    assert_same_rows(result_df, run_sql(awkward_dir, equivalent_sql(job)))


@pytest.mark.parametrize("hot_copies", [0, 500])
def test_large_batch_ingestion_limits_rows_per_task(
    spark, tmp_path, monkeypatch, hot_copies
):
    monkeypatch.setattr(partitioned, "ROWS_PER_TASK", 200)
    plays = [
        {"play_id": str(i), TIME: datetime(2025, 6, 2) + timedelta(minutes=i)}
        for i in range(1_000)
    ]
    undated = [
        {"play_id": "undated", "hang_time": value}
        for value in (0.0, -0.0, float("nan"), None) * 2
    ]
    data_dir = write_tables(
        tmp_path,
        inference_log=[*plays, *plays[::10], *undated, *plays[:1] * hot_copies],
    )
    ingested_df = jobs.stream_ingest_once(spark, data_dir)
    assert_same_rows(
        ingested_df, run_sql(data_dir, equivalent_sql(jobs.stream_ingest_once))
    )
    rows_per_file = [
        row_count
        for _, row_count in ingested_df.groupBy(F.input_file_name()).count().collect()
    ]
    assert sum(rows_per_file) == 1_003 and max(rows_per_file) < 250


def test_state_partition_count_is_independent_of_shuffle_partitions(spark, setting):
    setting("spark.sql.shuffle.partitions", "5000")
    setting("spark.example.option", "kept")
    session = small_state_session(
        SparkSession.builder.config("spark.executor.cores", "3").getOrCreate()
    )
    assert (
        int(session.conf.get("spark.sql.shuffle.partitions"))
        == DEFAULT_STATE_PARTITIONS
    )
    assert session.conf.get("spark.example.option") == "kept"
    assert spark.conf.get("spark.sql.shuffle.partitions") == "5000"
    setting(STATE_PARTITIONS_CONF, "200")
    assert small_state_session(spark).conf.get("spark.sql.shuffle.partitions") == "200"


def test_late_reading_merges_bursts_across_midnight(spark, namespace, tmp_path):
    def ingest_and_get_burst_sizes(*minutes):
        rows = [
            {"sensor_id": 1, TIME: datetime(2025, 6, 2) + timedelta(minutes=minute)}
            for minute in minutes
        ]
        write_parquet_file(
            tmp_path / f"{LOG}.parquet" / f"{minutes[0]}.parquet", LOG, rows
        )
        bursts_df = jobs.stream_fault_bursts(
            spark, str(tmp_path), schema=namespace.schema
        )
        return sorted(row["n"] for row in collect_rows(bursts_df))

    assert ingest_and_get_burst_sizes(-30, 90, 151) == [1, 1, 1]
    assert ingest_and_get_burst_sizes(30) == [1, 3]
    # A late reading moves the start of a five-day burst whose end is outside that reading's lookup window.
    assert ingest_and_get_burst_sizes(*range(3_600, 10_800, 60)) == [1, 3, 120]
    assert ingest_and_get_burst_sizes(3_540) == [1, 3, 121]


def test_late_row_updates_next_day_drift_across_month_boundary(
    spark, namespace, tmp_path
):
    def ingest_and_get_drift_flags(file_stem, *plays):
        rows = [
            {TIME: datetime(2025, month, day), "predicted_caught": value}
            for month, day, value in plays
        ]
        write_parquet_file(
            tmp_path / f"{LOG}.parquet" / f"{file_stem}.parquet", LOG, rows
        )
        drift_df = jobs.stream_prediction_drift(
            spark, str(tmp_path), schema=namespace.schema
        )
        return [
            (row.day.day, row.triggered)
            for row in drift_df.filter("slice_key IS NULL").orderBy("day").collect()
        ]

    assert ingest_and_get_drift_flags("early", (5, 31, 1), (6, 1, 1), (6, 2, 1)) == [
        (1, False),
        (2, False),
    ]
    assert ingest_and_get_drift_flags("late", (5, 31, 0)) == [(1, True), (2, False)]
