"""Tests for fault tolerance on executor loss, which triggers task retries and discards executor-local files."""

from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from modelvane.functions.draws import RandomGenerator
from modelvane.operators.joins import BROADCAST_THRESHOLD_CONF, lookup_join
from modelvane.operators.ordered import running_total
from modelvane.session import CHECKPOINT_DIR_CONF, materialize, get_shared_dir
from modelvane.sources.partitioned import AppendOnlyTable, RewritableTable
from tests.support.faults import fail_first_task_attempt
from tests.support.tables import assert_same_rows


@pytest.fixture
def rows(spark, setting):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "100")
    df = spark.range(2_000, numPartitions=4).selectExpr(
        "id", "if(id % 3 = 0, 0, id % 7) AS key"
    )
    return df.withColumn("draw", RandomGenerator("id").normal("draw"))


def mock_cluster_session(conf):
    spark_context = Mock(master="yarn", **{"getCheckpointDir.return_value": None})
    return SimpleNamespace(sparkContext=spark_context, conf=conf)


def test_salted_join_and_running_total_are_unaffected_by_task_retries(
    rows, setting, many_partitions
):
    setting(BROADCAST_THRESHOLD_CONF, "-1")
    counts_df = rows.groupBy("key").count()
    assert_same_rows(
        lookup_join(fail_first_task_attempt(rows), counts_df, ["key"]),
        lookup_join(rows, counts_df, ["key"]),
    )
    args = ["key"], "id", "id", "upto"
    assert_same_rows(
        running_total(fail_first_task_attempt(rows), *args),
        running_total(rows, *args, fit_in_tasks=True),
    )


def test_task_retries_do_not_write_duplicates(rows, namespace):
    partition_spec = "part", F.col("key").cast("string"), False
    append_only = AppendOnlyTable(namespace, "appended", *partition_spec)
    rewritable = RewritableTable(namespace, "revised", *partition_spec)
    append_only.append_new(fail_first_task_attempt(rows), ["id"])
    rewritable.replace(fail_first_task_attempt(rows))
    rewritable.upsert(fail_first_task_attempt(rows.filter("id < 700")), ["id"])
    for table in (append_only, rewritable):
        assert_same_rows(table.read().drop("part"), rows)


def test_materialize_checkpoints_to_shared_dir(spark, rows):
    checkpoint_dir = Path(urlparse(get_shared_dir(spark)).path)
    existing_files = set(checkpoint_dir.glob("rdd-*/part-*"))
    materialized_df = materialize(rows)
    assert len(set(checkpoint_dir.glob("rdd-*/part-*")) - existing_files) == 4
    assert_same_rows(materialized_df, rows)


def test_size_estimate_stays_bounded_across_iterative_joins(spark):
    df = spark.range(10)
    for _ in range(7):
        df = materialize(df.join(df.toDF("other"), F.expr("id = other")).select("id"))
    assert df.count() == 10
    assert int(str(df._jdf.queryExecution().analyzed().stats().sizeInBytes())) < 2**63


def test_cluster_session_requires_checkpoint_dir():
    with pytest.raises(ValueError, match=CHECKPOINT_DIR_CONF):
        get_shared_dir(mock_cluster_session({}))
    session = mock_cluster_session({CHECKPOINT_DIR_CONF: "hdfs:///shared"})
    get_shared_dir(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")
