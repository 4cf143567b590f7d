"""Tests for catalog tables, including that every write operation can be retried after an interruption."""

import shutil
from datetime import timedelta
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from modelvane.session import create_small_df
from modelvane.sources.catalog import Namespace, Table
from modelvane.sources.partitioned import (
    AppendOnlyTable,
    RewritableTable,
    TimeOrderedTable,
)
from modelvane.sources.spans import DailyTimeRanges
from tests.support.faults import stopping_at


@pytest.fixture
def table(spark, namespace):
    return create_populated_table(RewritableTable, namespace)


def create_populated_table(table_cls, namespace):
    """Create a day-partitioned table with two rows on 1 January, one on 2 January and one with a null day."""
    table = table_cls.by_day(
        namespace.table("counts"), F.make_date(F.lit(2025), F.lit(1), "day")
    )
    table.replace(
        counts(namespace.spark, (1, "a", 1), (1, None, 1), (2, "a", 1), (None, "a", 1))
    )
    return table


def counts(spark, *rows):
    return create_small_df(spark, rows, "day int, name string, n int")


def read_sorted_rows(table):
    return sorted(
        map(tuple, table.read().select("day", "name", "n").collect()), key=repr
    )


def get_partition_path(table, partition=None):
    table_dir = Path(urlparse(table.location()).path)
    return table_dir / f"{table.partition_col}={partition}" if partition else table_dir


def test_namespace_open_trims_names_and_is_idempotent(spark):
    first_namespace = Namespace.open(spark, " spark_catalog ", "\tquality_checks\n")
    first_namespace.table("kept").replace(spark.range(3))
    assert (
        Namespace.open(spark, schema="quality_checks").table("kept").read().count() == 3
    )
    with pytest.raises(ValueError, match="blank"):
        Namespace.open(spark, schema=" ")


def test_replace_supports_schema_change_and_reading_from_target(
    spark, namespace, table
):
    unpartitioned = namespace.table("plain")
    spark.range(3).write.saveAsTable(str(unpartitioned))
    assert unpartitioned.replace(counts(spark, (1, "a", 1), (2, None, 1))).columns == [
        "day",
        "name",
        "n",
    ]
    for target, expected_count in ((unpartitioned, 1), (table, 3)):
        assert (
            target.replace(target.read().filter("name = 'a'")).count() == expected_count
        )
        assert len(list(get_partition_path(target).parent.rglob("*.parquet"))) == len(
            target.read().inputFiles()
        )


def test_failed_replace_preserves_existing_rows(spark, namespace, table):
    unpartitioned = namespace.table("plain")
    original_rows = read_sorted_rows(table)
    unpartitioned.replace(table.read())
    for target in (unpartitioned, table):
        with pytest.raises(Exception, match="unreadable"):
            target.replace(
                counts(spark, (1, "a", 1)).withColumn(
                    "n", F.raise_error("unreadable").cast("int")
                )
            )
        assert read_sorted_rows(target) == original_rows


@pytest.mark.parametrize(
    ("method", "takes_effect"),
    [
        ("_commit", False),
        ("_catch_up", True),
        ("_register", True),
        ("_add_partitions", True),
    ],
)
def test_interrupted_replace_is_atomic(spark, table, method, takes_effect):
    original_rows = read_sorted_rows(table)
    with stopping_at(Table, method):
        table.replace(counts(spark, (9, "z", 9)), {"step": 1})
    assert (table.marks(), read_sorted_rows(table)) == (
        ({"step": 1}, [(9, "z", 9)]) if takes_effect else ({}, original_rows)
    )


@pytest.mark.parametrize("keeps_checksum", [True, False])
def test_truncated_manifest_falls_back_to_previous_version(
    spark, table, keeps_checksum
):
    original_rows = read_sorted_rows(table)
    table_root = get_partition_path(table).parent
    with stopping_at(Table, "_commit", after=True):
        table.rewrite(counts(spark, (1, "a", 7)), {"2025-01-01"}, {"step": 1})
    # Truncate the manifest to simulate a partial write.
    (table_root / "_manifest_odd.json").write_bytes(
        (table_root / "_manifest_odd.json").read_bytes()[:40]
    )
    if not keeps_checksum:
        (table_root / "._manifest_odd.json.crc").write_bytes(b"")
    assert (table.marks(), read_sorted_rows(table)) == ({}, original_rows)


def test_interrupted_create_completes_on_retry(spark, namespace):
    table = RewritableTable.by_day(namespace.table("counts"), F.current_date())
    empty_df = counts(spark)
    with stopping_at(Table, "_register"):
        table.create(empty_df)
    spark.sql(f"CREATE TABLE {table} (day int) USING parquet")
    table.create(empty_df)
    assert (
        get_partition_path(table).parent.name == "counts.table"
        and read_sorted_rows(table) == []
    )


def test_dropped_table_is_not_restored(spark, namespace, table):
    unpartitioned = namespace.table("plain")
    table_root = get_partition_path(table).parent
    unpartitioned.replace(spark.range(3))
    spark.sql(f"DROP TABLE {unpartitioned}")
    table.drop()
    assert not (unpartitioned.exists() or table.exists() or table_root.exists())
    assert unpartitioned.replace(spark.range(2)).count() == 2


def test_rejects_path_traversal_in_table_name(spark, namespace):
    with pytest.raises(ValueError, match="named only with"):
        namespace.table("../elsewhere").replace(spark.range(3))


def test_upsert_rewrites_only_affected_partitions(spark, table):
    unaffected_files = sorted(get_partition_path(table, "2025-01-02").iterdir())
    table.upsert(
        counts(spark, (1, None, 5), (3, "a", 5), (None, "a", 5)), ["day", "name"]
    )
    assert read_sorted_rows(table) == [
        (1, "a", 1),
        (1, None, 5),
        (2, "a", 1),
        (3, "a", 5),
        (None, "a", 5),
    ]
    assert sorted(get_partition_path(table, "2025-01-02").iterdir()) == unaffected_files


@pytest.mark.parametrize(
    ("method", "call", "takes_effect"),
    [
        ("_commit", 1, False),
        ("_drop_partitions", 1, True),
        ("_add_partitions", 1, True),
    ],
)
def test_interrupted_rewrite_is_atomic(spark, table, method, call, takes_effect):
    original_rows = read_sorted_rows(table)
    days = {"2025-01-01", "2025-01-02"}
    with stopping_at(RewritableTable, method, call):
        table.rewrite(
            table.read_partitions(days)
            .filter("day = 1")
            .withColumn("n", F.col("n") + 1),
            days,
            {"step": 1},
        )
    table.recover()
    rewritten_rows = [(1, "a", 2), (1, None, 2), (None, "a", 1)]
    assert (read_sorted_rows(table), table.marks()) == (
        (rewritten_rows, {"step": 1}) if takes_effect else (original_rows, {})
    )
    assert [
        entry.name for entry in spark.catalog.listTables(table.namespace.schema)
    ] == ["counts"]


@pytest.mark.parametrize("method", ["_drop_partitions", "_add_partitions"])
def test_rewrite_completes_previous_interrupted_rewrite(spark, table, method):
    with stopping_at(RewritableTable, method):
        table.rewrite(counts(spark, (1, "a", 7)), {"2025-01-01"})
    table.rewrite(counts(spark, (2, "a", 7)), {"2025-01-02"})
    assert read_sorted_rows(table) == [(1, "a", 7), (2, "a", 7), (None, "a", 1)]


def test_recovery_preserves_current_partitions(spark, table):
    table.rewrite(counts(spark, (1, "a", 7)), {"2025-01-01"})
    spark.sql(f"ALTER TABLE {table} UNSET TBLPROPERTIES ('modelvane.version')")
    table.recover()
    assert read_sorted_rows(table) == [(1, "a", 7), (2, "a", 1), (None, "a", 1)]


def test_rewrite_deletes_superseded_files(spark, table):
    for n in (5, 6):
        table.upsert(counts(spark, (1, "a", n)), ["day", "name"])
    assert (
        len(list(get_partition_path(table).rglob("*.parquet")))
        == len(table.read().inputFiles())
        == 3
    )


def test_rewrite_rejects_rows_outside_target_partitions(spark, table):
    original_rows = read_sorted_rows(table)
    with pytest.raises(Exception, match="outside the rewritten partitions"):
        table.rewrite(counts(spark, (1, "a", 7), (2, "a", 7)), {"2025-01-01"})
    assert read_sorted_rows(table) == original_rows


def test_replace_preserves_files_of_table_missing_from_catalog(spark, namespace):
    orphan_file = (
        Path(urlparse(namespace.location).path) / "forgotten" / "part-0.parquet"
    )
    orphan_file.parent.mkdir()
    orphan_file.touch()
    with pytest.raises(FileExistsError, match="catalog that outlives the session"):
        namespace.table("forgotten").replace(spark.range(3))
    assert orphan_file.exists()


def test_small_batch_scans_fraction_of_daily_partition(spark, namespace):
    table = TimeOrderedTable.by_day_of(namespace.table("events"), "at")
    events_df = spark.range(400_000).select(
        "id", F.timestamp_seconds(F.col("id") * 7_919 % 86_400).alias("at")
    )
    table.append_new(events_df, ["id"])
    in_range_df = table.read_spans(table.spans_of(events_df.filter("id = 5")))
    assert 5 in {row.id for row in in_range_df.collect()}
    scan = in_range_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() <= 40_000
    table.append_new(
        events_df.filter("id = 5").union(
            events_df.filter("id = 6").withColumn("id", -F.col("id"))
        ),
        ["id"],
    )
    assert table.read().count() == 400_001


def test_time_ranges_extend_across_midnight():
    ranges = DailyTimeRanges({"1970-01-02": (1_450, 1_460), "undated": (None, None)})
    lookback_ranges = ranges.reaching(-timedelta(minutes=19.5))
    assert lookback_ranges.minutes == {
        "1970-01-01": (1_430, 1_439),
        "1970-01-02": (1_440, 1_460),
    }
    assert ranges.reaching(timedelta(days=1)).minutes == {
        "1970-01-02": (1_450, 2_879),
        "1970-01-03": (2_880, 2_900),
    }


def test_append_deduplicates_after_interruption_and_ignores_uncommitted_files(
    spark, namespace
):
    table = create_populated_table(AppendOnlyTable, namespace)
    # Simulate a killed write: output files from a completed task whose job was never committed.
    uncommitted_dir = (
        get_partition_path(table)
        / "_temporary/0/task_20250101_0001_m_000000"
        / get_partition_path(table, "2025-01-02").name
    )
    shutil.copytree(get_partition_path(table, "2025-01-02"), uncommitted_dir)
    batch_df = counts(spark, (1, None, 9), (3, "a", 9), (None, "b", 9))
    with stopping_at(AppendOnlyTable, "append_new", after=True):
        table.append_new(batch_df.filter("day = 3"), ["day", "name"])
    table.append_new(batch_df, ["day", "name"])
    assert read_sorted_rows(table) == [
        (1, "a", 1),
        (1, None, 1),
        (2, "a", 1),
        (3, "a", 9),
        (None, "a", 1),
        (None, "b", 9),
    ]
