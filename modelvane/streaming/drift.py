"""Daily drift metrics on a stream. Bin edges must be fixed up front so that later rows cannot shift them."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from modelvane.functions.values import column
from modelvane.sources.catalog import Table
from modelvane.sources.partitioned import RewritableTable
from modelvane.streaming.sinks import cached, build_foreach_batch_writer


def build_drift_writer(
    counts_df: DataFrame,
    table: Table,
    keys: Sequence[str],
    compute_drift: Callable[[DataFrame], DataFrame],
    lookback: int = 0,
) -> DataStreamWriter:
    """Build a writer that maintains `table` as the result of `compute_drift` over all counts so far.

    `counts_df` is a streaming aggregate with `day` and `n` columns, saved as `<table>_counts`. `compute_drift`
    returns rows unique on `keys`, and each day's result depends on that day and the previous `lookback`
    days. A batch therefore recomputes only the days it changes and the following `lookback` days.
    """
    drift_table = RewritableTable.by_month_of(table, column("day"))
    counts_table = RewritableTable.by_month_of(table.beside("counts"), column("day"))
    count_keys = [name for name in counts_df.columns if name != "n"]

    def write_batch(batch_df: DataFrame, _: int) -> None:
        with cached(batch_df) as updates_df:
            updated_days = {
                row.day for row in updates_df.select("day").distinct().collect()
            }
            counts_table.upsert(updates_df, count_keys, _month_partitions(updated_days))
        affected_days = _expand_days(updated_days, lookback)
        input_days = _expand_days(affected_days, -lookback)
        drift_df = compute_drift(
            counts_table.read_partitions(_month_partitions(input_days)).filter(
                column("day").isin(input_days)
            )
        )
        drift_table.upsert(
            drift_df.filter(column("day").isin(affected_days)),
            keys,
            _month_partitions(affected_days),
        )

    counts_table.create(counts_df)
    drift_table.create(compute_drift(counts_table.read()))
    return build_foreach_batch_writer(counts_df, drift_table, write_batch)


def _month_partitions(days: set[date]) -> set[str]:
    return {day.replace(day=1).isoformat() for day in days}


def _expand_days(days: set[date], offset: int) -> set[date]:
    return {
        day + timedelta(step)
        for day in days
        for step in range(min(offset, 0), max(offset, 0) + 1)
    }
