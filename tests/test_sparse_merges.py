"""Tests that a sparse merge, which writes only the corrected day partitions, returns the same rows as a full merge."""

import pytest

from modelvane.functions.windows import parse_timestamp
from modelvane.operators.joins import BROADCAST_THRESHOLD_CONF
from modelvane.session import create_small_df
from modelvane.sources.merges import upsert_corrections
from modelvane.sources.partitioned import DAY_COL, RewritableTable

# (key, day of January 2025) pairs, including null keys, duplicates and a null timestamp.
LOG_ROWS = [
    ("a", 1),
    ("a", 1),
    (None, 1),
    ("b", 2),
    ("b", 2),
    (None, 2),
    ("c", 3),
    ("d", 3),
    ("e", None),
]


def day_to_timestamp(day):
    return day and parse_timestamp(f"2025-01-{day:02}")


def create_log_df(spark):
    return create_small_df(
        spark,
        [(key, day_to_timestamp(day), 0) for key, day in LOG_ROWS],
        "key string, at timestamp, loaded int",
    )


def merged(target, log_df, *corrections):
    """Apply (key, day, correction_id) tuples to the log as a sparse upsert and return the merged rows."""
    rows = [
        (key, day_to_timestamp(day), correction_id, correction_id)
        for key, day, correction_id in corrections
    ]
    corrections_df = create_small_df(
        target.spark, rows, "key string, at timestamp, loaded int, correction_id bigint"
    )
    return upsert_corrections(
        target, log_df, corrections_df, ["key"], "loaded", sparse=True
    )


@pytest.fixture
def target(namespace):
    return RewritableTable.by_day_of(namespace.table("merged"), "at")


def test_merge_without_corrections_does_not_read_log(spark, target):
    columns = (
        "string(raise_error('read')) AS key",
        "timestamp_seconds(id) AS at",
        "0 AS loaded",
    )
    merged_df = merged(target, spark.range(3).selectExpr(*columns))
    assert merged_df.columns == [
        "key",
        "at",
        "loaded",
        "merge_action",
        "correction_id",
        DAY_COL,
    ]
    assert target.read().isEmpty()


@pytest.mark.parametrize("broadcast_bytes", ["-1", "1000000"])
def test_merge_writes_only_corrected_partitions_until_they_cover_most_of_log(
    spark, target, setting, broadcast_bytes
):
    def assert_merge_result(corrections, upserted_rows, saved_count):
        merged_df = merged(target, create_log_df(spark), *corrections)
        actual = merged_df.selectExpr(
            "key", f"try_cast(right({DAY_COL}, 2) AS int)", "merge_action"
        ).collect()
        unchanged_rows = [
            (key, day, "kept")
            for key, day in LOG_ROWS
            if key not in {key for key, *_ in upserted_rows}
        ]
        assert sorted(map(tuple, actual), key=repr) == sorted(
            [*unchanged_rows, *upserted_rows], key=repr
        )
        assert target.read().count() == saved_count

    setting(BROADCAST_THRESHOLD_CONF, broadcast_bytes)
    assert_merge_result([], [], saved_count=0)
    assert_merge_result([("a", 9, 1)], [("a", 9, "updated")], saved_count=2)
    assert_merge_result(
        [("a", 2, 2), ("f", 2, 3)],
        [("a", 2, "updated"), ("f", 2, "inserted")],
        saved_count=9,
    )
    assert_merge_result(
        [("a", None, 4), ("f", 9, 5)],
        [("a", None, "updated"), ("f", 9, "inserted")],
        saved_count=4,
    )
