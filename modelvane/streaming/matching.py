"""Keyed interval join of two streams, where either side may arrive first or arbitrarily late.

Spark's stream-stream join could never evict state here, and would hold all rows of a hot key in one
task. Instead, each side is stored in time order, and each batch is joined with only the time ranges
of the other side that could match it.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from modelvane.functions.values import column
from modelvane.functions.windows import micros_between, time_slot
from modelvane.operators.joins import skew_aware_join
from modelvane.session import run_concurrently
from modelvane.sources.catalog import Table
from modelvane.sources.partitioned import TimeOrderedTable
from modelvane.streaming.sinks import cached, build_foreach_batch_writer


@dataclass(frozen=True)
class IntervalJoinRule:
    """Matches an event to replies with the same `key` and a timestamp from the event time to `limit` later, inclusive."""

    key: str
    event_time: str
    reply_time: str
    limit: timedelta

    def join(
        self, events_df: DataFrame, replies_df: DataFrame, fewer_events: bool = False
    ) -> DataFrame:
        """Return all matches. A time bucket in the join key avoids comparing a hot key's rows that are far apart."""
        reply_bucket = time_slot(self.reply_time, self.limit)
        events_df = events_df.withColumn(
            "_slot", time_slot(self.event_time, self.limit)
        )
        replies_df = replies_df.withColumn(
            "_slot", F.explode(F.array(reply_bucket, reply_bucket - 1))
        )
        larger_df, smaller_df = (
            (replies_df, events_df) if fewer_events else (events_df, replies_df)
        )
        candidates_df = skew_aware_join(larger_df, smaller_df, [self.key, "_slot"])
        delay_micros = micros_between(self.event_time, self.reply_time)
        return candidates_df.filter(
            delay_micros.between(0, self.limit // timedelta(microseconds=1))
        ).drop("_slot")


def build_match_writer(
    events_df: DataFrame,
    replies_df: DataFrame,
    rule: IntervalJoinRule,
    table: Table,
    enrich: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataStreamWriter:
    """Build a writer that appends each distinct match to `table` once, with the columns added by `enrich`.

    The two sides are saved as `<table>_events` and `<table>_replies`. Appends to all three tables are
    idempotent, so a replayed batch adds only the rows that the interrupted attempt did not write.
    """
    events_df = events_df.filter(
        column(rule.key).isNotNull() & column(rule.event_time).isNotNull()
    )
    replies_df = replies_df.filter(
        column(rule.key).isNotNull() & column(rule.reply_time).isNotNull()
    )
    matches_table = TimeOrderedTable.by_day_of(table, rule.event_time)
    events_table = TimeOrderedTable.by_day_of(table.beside("events"), rule.event_time)
    replies_table = TimeOrderedTable.by_day_of(table.beside("replies"), rule.reply_time)

    def join_and_append(new_events_df: DataFrame, new_replies_df: DataFrame) -> None:
        event_spans, reply_spans = run_concurrently(
            table.spark,
            lambda: events_table.spans_of(new_events_df),
            lambda: replies_table.spans_of(new_replies_df),
        )
        joined_dfs = [rule.join(new_events_df, new_replies_df)]
        if lookahead_spans := event_spans.reaching(rule.limit).on_days(
            replies_table.stored_partitions()
        ):
            joined_dfs.append(
                rule.join(
                    new_events_df,
                    replies_table.read_spans(lookahead_spans),
                    fewer_events=True,
                )
            )
        if lookback_spans := reply_spans.reaching(-rule.limit).on_days(
            events_table.stored_partitions()
        ):
            joined_dfs.append(
                rule.join(events_table.read_spans(lookback_spans), new_replies_df)
            )
        # A redelivered row is in both the batch and the stored table, so its matches need deduplicating.
        with cached(
            enrich(
                reduce(DataFrame.unionByName, joined_dfs).distinct()
                if len(joined_dfs) > 1
                else joined_dfs[0]
            )
        ) as matches_df:
            matches_table.append_new(matches_df, matches_df.columns)
        run_concurrently(
            table.spark,
            lambda: events_table.append_new(
                new_events_df, events_df.columns, event_spans
            ),
            lambda: replies_table.append_new(
                new_replies_df, replies_df.columns, reply_spans
            ),
        )

    def write_batch(batch_df: DataFrame, _: int) -> None:
        with cached(_extract_join_side(batch_df, "event")) as new_events_df, cached(
            _extract_join_side(batch_df, "reply")
        ) as new_replies_df:
            join_and_append(new_events_df, new_replies_df)

    events_table.create(events_df)
    replies_table.create(replies_df)
    matches_table.create(enrich(events_df.join(replies_df, rule.key)))
    tagged_df = events_df.select(F.struct("*").alias("event")).unionByName(
        replies_df.select(F.struct("*").alias("reply")), allowMissingColumns=True
    )
    return build_foreach_batch_writer(tagged_df, matches_table, write_batch)


def _extract_join_side(batch_df: DataFrame, side: str) -> DataFrame:
    return batch_df.filter(F.isnotnull(side)).select(f"{side}.*").distinct()
