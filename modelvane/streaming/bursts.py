"""Sessionization of streaming events into bursts. Late events may extend or merge existing bursts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from modelvane.functions.values import column, named
from modelvane.functions.windows import time_slot, to_utc_date
from modelvane.operators.groups import sums
from modelvane.sources.catalog import Table
from modelvane.sources.partitioned import RewritableTable
from modelvane.streaming.sinks import cached, build_foreach_batch_writer


def aggregate_partial_bursts(
    events_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    gap: timedelta,
    count_exprs: Mapping[str, Column],
) -> DataFrame:
    """Aggregate events by key and time bucket of length `gap`. Each group always falls within one burst.

    This bounds the rows per key by the number of time buckets, regardless of event volume.
    """
    bounds = F.min(time_col).alias("first_at"), F.max(time_col).alias("last_at")
    return (
        events_df.groupBy(*keys, time_slot(time_col, gap).alias("_slot"))
        .agg(*bounds, *named(count_exprs))
        .drop("_slot")
    )


def merge_partial_bursts(
    partials_df: DataFrame,
    keys: Sequence[str],
    gap: timedelta,
    count_cols: Sequence[str],
) -> DataFrame:
    """Merge each key's partial bursts that overlap or are at most `gap` apart. Merged bursts are also valid input."""
    window = Window.partitionBy(*keys).orderBy("first_at", "last_at")
    max_previous_end = F.max("last_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    exceeds_gap = F.unix_micros("first_at") - F.unix_micros(
        max_previous_end
    ) > gap // timedelta(microseconds=1)
    return (
        partials_df.withColumn("_is_apart", exceeds_gap)
        .withColumn("_burst", F.count_if("_is_apart").over(window))
        .groupBy(*keys, "_burst")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            *sums(*count_cols),
        )
        .drop("_burst")
    )


def build_burst_writer(
    events_df: DataFrame,
    table: Table,
    keys: Sequence[str],
    time_col: str,
    gap: timedelta,
    count_exprs: Mapping[str, Column],
) -> DataStreamWriter:
    """Build a writer that maintains one row per burst with `first_at`, `last_at` and the additive `count_exprs`.

    `table` is partitioned by burst end date, and each batch rewrites only the days with bursts it could
    affect. The batch ID is committed with the rows, so replayed batches are skipped.
    """
    bursts_table = RewritableTable.by_day_of(table, "last_at")
    events_df = events_df.filter(column(time_col).isNotNull())

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        bursts_table.recover()
        if bursts_table.marks().get("batch") == batch_id:
            return
        with cached(
            aggregate_partial_bursts(batch_df, keys, time_col, gap, count_exprs)
        ) as partials_df:
            affected_days = (
                partials_df.select(F.explode(_days_covered(gap))).distinct().collect()
            )
            if not affected_days:
                return
            partitions = _add_burst_end_days(
                bursts_table, {day.isoformat() for (day,) in affected_days}
            )
            combined_df = partials_df.union(
                bursts_table.read_partitions(partitions).select(*partials_df.columns)
            )
            bursts_table.rewrite(
                merge_partial_bursts(combined_df, keys, gap, list(count_exprs)),
                partitions,
                {"batch": batch_id},
            )

    bursts_table.create(
        aggregate_partial_bursts(events_df, keys, time_col, gap, count_exprs)
    )
    return build_foreach_batch_writer(events_df, bursts_table, write_batch)


def _days_covered(margin: timedelta = timedelta(0)) -> Column:
    """Return the UTC dates that a burst spans when padded by `margin` on both sides."""
    start = F.timestamp_seconds(
        F.unix_seconds("first_at") - int(margin.total_seconds())
    )
    end = F.timestamp_seconds(F.unix_seconds("last_at") + int(margin.total_seconds()))
    return F.sequence(to_utc_date(start), to_utc_date(end))


def _add_burst_end_days(bursts_table: RewritableTable, days: set[str]) -> set[str]:
    """Return `days` plus the end dates of stored bursts that overlap any of them."""
    later_days = {
        day for day in bursts_table.stored_partitions() if day > min(days)
    } - days
    if not later_days:
        return days
    overlaps_days = F.arrays_overlap(
        _days_covered().cast("array<string>"), F.lit(sorted(days))
    )
    return days | bursts_table.partitions_of(
        bursts_table.read_partitions(later_days).filter(overlaps_days)
    )
