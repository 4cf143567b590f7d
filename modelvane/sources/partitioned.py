"""Partition-level updates to large tables, in steps that are safe to retry after a failure."""

from __future__ import annotations

import math
import re
import secrets
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import timedelta
from itertools import accumulate
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelvane.functions.values import column, quoted, text_literal
from modelvane.functions.windows import time_slot, to_utc_date
from modelvane.operators.joins import TASK_COL, join_on, deduplicate_hot_rows
from modelvane.session import create_small_df
from modelvane.sources.catalog import Table
from modelvane.sources.manifest import Manifest, list_directory
from modelvane.sources.spans import DailyTimeRanges

DAY_COL = "partition_day"
MONTH_COL = "partition_month"
MINUTE_COL = "partition_minute"

# Partition for rows with a null date or timestamp.
UNDATED_PARTITION = "undated"

# Approximate maximum number of rows from one day that a task deduplicates, sorts and writes.
ROWS_PER_TASK = 250_000

# Partition names that need no escaping in a directory name.
_PLAIN_NAME = re.compile(r"[\w+.-]+", re.ASCII)


@dataclass(frozen=True)
class PartitionedTable(Table):
    """A table partitioned by the string column `partition_col`, computed by the `partition_of` expression.

    Partition names are held in memory, so they must have low cardinality, as dates do.
    If `gather` is set, rows are shuffled by partition before each write to reduce the number of files.
    """

    partition_col: str
    partition_of: Column = field(compare=False)
    gather: bool = True

    @classmethod
    def by_day(cls, table: Table, day: Column) -> Self:
        """Partition by date, with a separate partition for null dates."""
        return cls(table.namespace, table.name, DAY_COL, partition_name(day))

    @classmethod
    def by_day_of(cls, table: Table, time_col: str) -> Self:
        """Partition by the UTC date of a timestamp column. Intended for logs."""
        return cls.by_day(table, to_utc_date(time_col))

    @classmethod
    def by_month_of(cls, table: Table, day: Column) -> Self:
        """Partition by month, naming each partition after its first day. Intended for small metric tables."""
        return cls(
            table.namespace,
            table.name,
            MONTH_COL,
            partition_name(F.trunc(day, "month")),
            gather=False,
        )

    def partitions_of(self, rows: DataFrame) -> set[str]:
        """Return the distinct partitions that `rows` belong to."""
        return {row[0] for row in rows.select(self.partition_of).distinct().collect()}

    def stored_partitions(self) -> set[str]:
        return set(self.folders())

    def folders(self) -> Mapping[str, str]:
        """Map each partition to its directory, which changes whenever the partition is overwritten."""
        manifest = self.recover()
        partitions = manifest.partitions if manifest else {}
        return {
            name: f"{manifest.generation}/{path}" for name, path in partitions.items()
        }

    def read_partitions(self, partitions: Collection[str]) -> DataFrame:
        return self.read().filter(partition_filter(self.partition_col, partitions))

    def create(self, template_df: DataFrame) -> None:
        """Create the table with the schema of `template_df` if it does not exist."""
        if not (self.recover() or self.exists()):
            self.replace(self.spark.createDataFrame([], template_df.schema).limit(0))

    def gathered(self, rows: DataFrame) -> DataFrame:
        """Shuffle rows by partition. Unlike `repartition`, rebalancing splits a large partition across tasks."""
        return (
            rows.withColumn("_home", self.partition_of)
            .hint("rebalance", "_home")
            .drop("_home")
        )

    def _write(self, rows: DataFrame, generation: str) -> Manifest:
        path = f"{self._folder}/{generation}"
        output_df = self._placed(rows)
        output_df.write.parquet(path, partitionBy=self.partition_col)
        partitions = {
            name.partition("=")[2]: name
            for name in list_directory(self.spark, path)
            if "=" in name
        }
        self._check_names(partitions)
        return Manifest(
            generation,
            output_df.schema.toNullable().toDDL(),
            self.partition_col,
            partitions,
        )

    def _placed(self, rows: DataFrame) -> DataFrame:
        """Prepare rows for writing: rebalance if `gather` is set, then add the partition column."""
        return (self.gathered(rows) if self.gather else rows).withColumn(
            self.partition_col, self.partition_of
        )

    def _arranged(self, rows: DataFrame) -> DataFrame:
        """Add the partition column and align column order and types with the table schema."""
        schema = self.spark.table(str(self)).schema
        return self._placed(rows).selectExpr(*map(quoted, schema.names)).to(schema)

    def _current(self) -> Manifest:
        if (manifest := self.recover()) is None:
            raise ValueError(
                f"{self} was not saved by this library, so it cannot be changed in parts"
            )
        return manifest

    def _check_names(self, partitions: Collection[str]) -> None:
        if not all(map(_PLAIN_NAME.fullmatch, [self.partition_col, *partitions])):
            raise ValueError(
                f"partitions of {self} may be named only with letters, digits and _+.-"
            )


class AppendOnlyTable(PartitionedTable):
    """A partitioned table whose rows are immutable."""

    def append(
        self, rows: DataFrame, partitions: Collection[str] | None = None
    ) -> None:
        """Append rows. Pass their `partitions`, if known, to avoid an extra scan.

        Partitions are registered before their files are written, so a failure cannot leave untracked files.
        """
        self.create(rows)
        manifest = self._current()
        partitions = self.partitions_of(rows) if partitions is None else partitions
        self._check_names(partitions)
        if new_paths := {
            name: f"{self.partition_col}={name}"
            for name in partitions
            if name not in manifest.partitions
        }:
            self._add_partitions(
                self._commit(
                    replace(manifest, partitions={**manifest.partitions, **new_paths})
                ),
                new_paths,
            )
        if partitions:
            # A unique attempt ID prevents this write from committing task files left by a killed write.
            writer = self._arranged(rows).write.option(
                "mapreduce.job.application.attempt.id", secrets.randbits(31)
            )
            writer.parquet(
                f"{self._folder}/{manifest.generation}",
                mode="append",
                partitionBy=self.partition_col,
            )

    def append_new(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        partitions: Collection[str] | None = None,
    ) -> None:
        """Append only rows whose unique key is not already stored, making retries idempotent.

        The key must determine the partition, since only the incoming rows' `partitions` are checked.
        """
        partitions = self.partitions_of(rows) if partitions is None else partitions
        if not self.stored_partitions().isdisjoint(partitions):
            # The semi join lets Spark filter by a small batch instead of shuffling the stored rows.
            stored_keys_df = self._stored_near(partitions).select(*keys)
            rows = join_on(
                rows,
                join_on(stored_keys_df, rows.select(*keys), keys, "left_semi"),
                keys,
                "left_anti",
            )
        self.append(rows, partitions)

    def _stored_near(self, partitions: Collection[str]) -> DataFrame:
        return self.read_partitions(partitions)


@dataclass(frozen=True)
class TimeOrderedTable(AppendOnlyTable):
    """An append-only log partitioned by day and sorted by minute, so small batches can skip most of a partition.

    The minute is stored as a separate column because Parquet keeps no statistics on Spark's default timestamps.
    """

    minute_of: Column | None = field(default=None, compare=False)

    @classmethod
    def by_day_of(cls, table: Table, time_col: str) -> Self:
        return replace(
            super().by_day_of(table, time_col),
            minute_of=time_slot(time_col, timedelta(minutes=1)),
        )

    def spans_of(self, rows: DataFrame) -> DailyTimeRanges:
        bounds_df = rows.groupBy(self.partition_of).agg(
            F.min(self.minute_of), F.max(self.minute_of)
        )
        return DailyTimeRanges(
            {day: (first, last) for day, first, last in bounds_df.collect()}
        )

    def read_spans(self, spans: DailyTimeRanges) -> DataFrame:
        return (
            self.read_partitions(spans)
            .filter(spans.cover(MINUTE_COL))
            .drop(self.partition_col, MINUTE_COL)
        )

    def append_new(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        partitions: DailyTimeRanges | None = None,
    ) -> None:
        """Append rows with new keys, checking only the batch's time ranges. The key must determine the timestamp."""
        super().append_new(
            rows, keys, self.spans_of(rows) if partitions is None else partitions
        )

    def append_distinct(self, rows: DataFrame) -> None:
        """Deduplicate `rows` and append those not already stored.

        Tasks are allocated to each day by row count, so per-task memory does not grow with the batch. If all days
        are new, the deduplication shuffle also distributes the rows for the write.
        """
        day_col = self.partition_col
        data_cols = rows.columns
        rows = rows.withColumn(day_col, self.partition_of)
        minute_counts_df = rows.groupBy(
            day_col, self.minute_of.alias(MINUTE_COL)
        ).count()
        day_stats = (
            minute_counts_df.groupBy(day_col)
            .agg(F.min(MINUTE_COL), F.max(MINUTE_COL), F.sum("count"), F.max("count"))
            .collect()
        )
        spans = DailyTimeRanges(
            {day: (first, last) for day, first, last, _, _ in day_stats}
        )
        task_counts = {
            day: math.ceil(n_rows / ROWS_PER_TASK) for day, _, _, n_rows, _ in day_stats
        }
        # Duplicates fall in the same minute, so only a high-volume minute can hold enough to overload a task.
        if any(
            max_rows_per_minute > ROWS_PER_TASK for *_, max_rows_per_minute in day_stats
        ):
            rows = deduplicate_hot_rows(rows)
        rows = dealt(
            rows,
            day_col,
            task_counts,
            lambda n_tasks: F.array(F.pmod(F.hash(*map(column, data_cols)), n_tasks)),
        )
        table = (
            replace(self, gather=False)
            if self.stored_partitions().isdisjoint(spans)
            else self
        )
        table.append_new(rows.drop(day_col).distinct().drop(TASK_COL), data_cols, spans)

    def _stored_near(self, partitions: DailyTimeRanges) -> DataFrame:
        return self.read_spans(partitions)

    def _placed(self, rows: DataFrame) -> DataFrame:
        output_df = super()._placed(rows.withColumn(MINUTE_COL, self.minute_of))
        return output_df.sortWithinPartitions(self.partition_col, MINUTE_COL)


class RewritableTable(PartitionedTable):
    """A partitioned table whose partitions can be overwritten with rows derived from their own contents.

    After a failure, reads may be stale until `recover` or `marks` is called, so call one before reading for a rewrite.
    """

    def rewrite(
        self, rows: DataFrame, partitions: Collection[str], marks: Mapping | None = None
    ) -> None:
        """Overwrite `partitions` with `rows`, failing if any row belongs to another partition.

        The rows and `marks` are committed atomically.
        """
        self._check_names(partitions)
        manifest = self._current()
        revision = secrets.token_hex(8)
        if partitions:
            partition_error = F.raise_error(
                f"a row lies outside the rewritten partitions of {self}"
            )
            revision_expr = F.when(
                partition_filter(self.partition_col, partitions), revision
            ).otherwise(partition_error)
            writer = self._arranged(rows).withColumn("_revision", revision_expr).write
            path = f"{self._folder}/{manifest.generation}/revisions"
            writer.parquet(
                path, mode="append", partitionBy=[self.partition_col, "_revision"]
            )
        new_paths = {
            name: f"revisions/{self.partition_col}={name}/_revision={revision}"
            for name in partitions
        }
        marks = manifest.marks if marks is None else marks
        manifest = self._commit(
            replace(
                manifest, partitions={**manifest.partitions, **new_paths}, marks=marks
            )
        )
        self._drop_partitions(manifest, partitions)
        self._add_partitions(manifest, partitions)

    def upsert(
        self, rows: DataFrame, keys: Sequence[str], partitions: set[str] | None = None
    ) -> None:
        """Insert `rows`, replacing stored rows with the same unique key. The key must determine the partition."""
        partitions = self.partitions_of(rows) if partitions is None else partitions
        if partitions & self.stored_partitions():
            unchanged_df = join_on(
                self.read_partitions(partitions), rows.select(*keys), keys, "left_anti"
            )
            rows = rows.unionByName(unchanged_df.select(*rows.columns))
        self.rewrite(rows, partitions)


def dealt(
    rows: DataFrame,
    partition_col: str,
    task_counts: Mapping[str, int],
    assign_tasks: Callable[[Column], Column],
) -> DataFrame:
    """Repartition rows using `task_counts` tasks per table partition, and add the task ID as `TASK_COL`.

    `assign_tasks` takes the task count of a row's partition and returns an array of zero-based target task indices.
    """
    task_ranges = zip(
        task_counts, accumulate(task_counts.values(), initial=0), task_counts.values()
    )
    task_ranges_df = F.broadcast(
        create_small_df(
            rows.sparkSession, task_ranges, "_partition string, _first int, _count int"
        )
    )
    assigned_df = rows.join(task_ranges_df, F.col(partition_col) == F.col("_partition"))
    assigned_df = assigned_df.withColumn(
        TASK_COL, F.explode(assign_tasks(F.col("_count")))
    )
    assigned_df = assigned_df.withColumn(
        TASK_COL, F.col(TASK_COL) + F.col("_first")
    ).drop(*task_ranges_df.columns)
    return assigned_df.repartitionById(max(1, sum(task_counts.values())), TASK_COL)


def partition_name(day: Column) -> Column:
    return F.coalesce(day.cast("string"), F.lit(UNDATED_PARTITION))


def partition_filter(partition_col: str, partitions: Collection[str]) -> Column:
    literals = ", ".join(map(text_literal, sorted(partitions)))
    return F.expr(f"{quoted(partition_col)} IN ({literals})" if partitions else "false")
