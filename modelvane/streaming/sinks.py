"""Idempotent stream writers: batches can be replayed without losing or duplicating rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from modelvane.session import clone_session_with_conf
from modelvane.sources.partitioned import (
    PartitionedTable,
    RewritableTable,
    TimeOrderedTable,
)

# Number of state store partitions. A stream's checkpoint retains the value from its first run.
STATE_PARTITIONS_CONF = "spark.modelvane.statePartitions"
DEFAULT_STATE_PARTITIONS = 8


def small_state_session(spark: SparkSession) -> SparkSession:
    """Clone the session with shuffle partitions sized for a stream whose state is a small aggregate.

    Such streams run without adaptive query execution, and each batch writes files for every shuffle
    partition. A partition count sized for shuffling a full log would add excessive per-batch overhead.
    """
    n_partitions = spark.conf.get(STATE_PARTITIONS_CONF, str(DEFAULT_STATE_PARTITIONS))
    return clone_session_with_conf(spark, "spark.sql.shuffle.partitions", n_partitions)


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all available data, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def build_foreach_batch_writer(
    stream_df: DataFrame,
    table: PartitionedTable,
    write_batch: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Build a writer that calls `write_batch` with each batch's new or updated rows and its batch ID.

    `table` must exist. The checkpoint is stored in its directory, so dropping the table resets the stream.
    """
    checkpoint_path = f"{table.location()}/_checkpoint"
    return (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(write_batch)
    )


def build_upsert_writer(
    stream_df: DataFrame, table: RewritableTable, keys: Sequence[str]
) -> DataStreamWriter:
    """Build a writer that upserts the latest version of each row of a streaming aggregate into `table`."""

    def write_batch(batch_df: DataFrame, _: int) -> None:
        with cached(batch_df) as updates_df:
            table.upsert(updates_df, keys)

    table.create(stream_df)
    return build_foreach_batch_writer(stream_df, table, write_batch)


def build_dedup_append_writer(
    stream_df: DataFrame, table: TimeOrderedTable
) -> DataStreamWriter:
    """Build a writer that appends each distinct row to `table` once, however far apart duplicates arrive.

    `dropDuplicates` would keep a second copy of the whole log as state and send all duplicates of a row
    to one task. This writer deduplicates in tasks of bounded size and uses the table itself as state.
    """

    def write_batch(batch_df: DataFrame, _: int) -> None:
        table.append_distinct(batch_df)

    table.create(stream_df)
    return build_foreach_batch_writer(stream_df, table, write_batch)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of the context. Lineage is preserved to allow recovery from executor loss."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
