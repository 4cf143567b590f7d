"""Maintain a corrected copy of a log, rewriting only the daily partitions that change.

The target always equals the current log with the latest correction per key applied. The latest corrections
are stored in `<table>_corrections`. As a result, the log may grow between merges, and merges are idempotent
and independent of how corrections are batched or ordered.

A merge first joins only the log's keys to the latest corrections and computes a digest per day. Only days whose
digest differs from the stored one are then read in full, and their rows are shuffled at most once.
Corrections are applied with hash joins to avoid sorting the log by key.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from modelvane.functions.values import column
from modelvane.operators.deliveries import latest_per_key
from modelvane.operators.groups import sums
from modelvane.operators.joins import (
    Lookup,
    join_on,
    copartitioned_hash_join,
    lookup_join,
)
from modelvane.operators.verdicts import verdict
from modelvane.session import materialize, with_concurrent_writers
from modelvane.sources.catalog import Table
from modelvane.sources.partitioned import RewritableTable, dealt, partition_filter

# Target rows per join-and-write task within a day, used when the corrections are too large to broadcast.
ROWS_PER_TASK = 2_000_000

# Approximate limit on the number of corrections each of those tasks holds in memory.
MATCHES_PER_TASK = 250_000

# After a broadcast join, skip repartitioning if the output files would average more than this many rows.
MIN_FILE_ROWS = 50_000

# A key is salted across all of its day's tasks if it exceeds both ROWS_PER_TASK and this share of the rewritten rows.
_HOT_KEY_MIN_SHARE = 1e-5


def upsert_corrections(
    target: RewritableTable,
    log: DataFrame,
    corrections: DataFrame,
    keys: Sequence[str],
    loaded_col: str,
    sparse: bool = False,
) -> DataFrame:
    """Upsert the latest correction per key into the log, write the result to `target` and return it.

    A correction replaces all rows with its key, or is inserted if there are none. `corrections` has the log's
    columns plus `correction_id`. The latest is chosen by `loaded_col`, with ties broken by the highest id.
    The output adds two columns: `merge_action` ('kept', 'updated' or 'inserted') and `correction_id`.

    Use `sparse` when the result only feeds another merge. If most log rows fall on days without corrections,
    those days are returned directly from the log instead of being written to `target`.
    """
    latest_corrections = _save_latest_corrections(
        target, corrections, keys, [loaded_col, "correction_id"]
    )
    correction_ids = latest_corrections.select(
        *keys, F.struct("correction_id").alias("correction")
    )
    overlay = _CorrectionOverlay(target, log, correction_ids, [loaded_col], sparse)
    matched_keys = overlay.matches.select(
        *keys, F.lit("updated").alias("merge_action")
    ).distinct()
    upserts = join_on(
        latest_corrections, matched_keys.hint("merge"), keys, "left"
    ).fillna({"merge_action": "inserted"})
    kept_action = {"merge_action": F.lit("kept")}
    passthrough_df = overlay.save(
        lambda rows: rows.filter("correction IS NULL").withColumns(kept_action), upserts
    )
    return target.read().unionByName(
        passthrough_df.withColumns(kept_action), allowMissingColumns=True
    )


def merge_labels(
    target: RewritableTable,
    log: DataFrame,
    label_updates: DataFrame,
    key: str,
    label_col: str,
    watched: Sequence[str],
) -> DataFrame:
    """Write the log to `target` with each key's latest label update applied, and return the unmatched updates.

    `label_updates` has the key, the label, `labeled_at` and `update_id`; a null label clears the logged label. The
    target adds three columns: `logged_label`, and the latest update's `labeled_at` and `update_id`. `watched` lists
    the change detection columns, such as the load time, that distinguish a log row from the row it replaced.
    """
    order = ["labeled_at", "update_id"]
    latest_updates = _save_latest_corrections(
        target, label_updates.select(key, label_col, *order), [key], order
    )
    overlay = _CorrectionOverlay(
        target,
        log,
        latest_updates.select(key, verdict(label_col).alias("correction")),
        watched,
    )
    label = F.when(F.isnull("correction"), column(label_col)).otherwise(
        F.col("correction.label")
    )
    update_exprs = {"logged_label": column(label_col), label_col: label}
    update_exprs |= {name: F.col("correction")[name] for name in order}
    overlay.save(lambda rows: rows.withColumns(update_exprs))
    unmatched_keys = join_on(
        latest_updates.select(key),
        overlay.matches.select(key).hint("merge"),
        [key],
        "left_anti",
    )
    return lookup_join(label_updates, unmatched_keys, [key], "left_semi")


def _save_latest_corrections(
    target: Table, corrections: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Save and return the latest correction per key across the new and previously stored corrections."""
    table = target.beside("corrections")
    if table.recover():
        corrections = corrections.unionByName(table.read(), allowMissingColumns=True)
    return table.replace(latest_per_key(corrections, keys, order))


@dataclass(frozen=True)
class _CorrectionOverlay:
    """Merges a log and its latest corrections (`winners`: key columns plus a `correction` struct) into `target`."""

    target: RewritableTable
    log: DataFrame
    winners: DataFrame
    watched: Sequence[str]
    sparse: bool = False

    @property
    def matches(self) -> DataFrame:
        """Corrections that match the log, one row per key and day, with the matching row count `n`."""
        return self._census.filter("correction IS NOT NULL")

    def save(
        self,
        apply_corrections: Callable[[DataFrame], DataFrame],
        added: DataFrame | None = None,
    ) -> DataFrame:
        """Update the target with the output of `apply_corrections` plus the `added` rows.

        `apply_corrections` receives the log rows joined with their `correction`.
        Returns the log rows that a sparse target does not store.
        """
        day_col = self.target.partition_col
        partial_stats = self._census.select(
            day_col, "n", "digest", F.isnotnull("correction").alias("is_match")
        )
        if added is not None:
            added = materialize(added).withColumn(day_col, self.target.partition_of)
            partial_stats = partial_stats.union(
                added.select(
                    day_col,
                    F.lit(0),
                    _summable_hash(*map(column, added.columns)),
                    F.lit(None),
                )
            )
        count_exprs = F.expr("count_if(is_match) AS matches"), F.expr(
            "count_if(NOT is_match) AS pieces"
        )
        is_uncorrected = F.expr("every(is_match <=> false) AS is_plain")
        days = (
            partial_stats.groupBy(F.col(day_col).alias("name"))
            .agg(*sums("n", "digest"), *count_exprs, is_uncorrected)
            .collect()
        )
        days, passthrough_df = self._divided(days)
        marks = {
            "columns": self.log.schema.simpleString(),
            "days": {row.name: f"{row.n}:{row.digest}" for row in days},
        }

        previous_marks = self.target.marks()
        previous_digests = (
            previous_marks["days"]
            if previous_marks.get("columns") == marks["columns"]
            else None
        )
        changed_partitions = {
            name for name, _ in marks["days"].items() ^ (previous_digests or {}).items()
        }
        if previous_digests is not None and not changed_partitions:
            return passthrough_df
        changed_day_stats = [row for row in days if row.name in changed_partitions]
        rows = self._dated_log
        if self.sparse or len(changed_day_stats) < len(days):
            rows = rows.filter(
                partition_filter(day_col, [row.name for row in changed_day_stats])
            )
        rows = apply_corrections(self._joined(rows, changed_day_stats)).drop(
            "correction"
        )
        if added is not None:
            rows = rows.unionByName(
                self.target.gathered(
                    added.filter(partition_filter(day_col, changed_partitions))
                ),
                allowMissingColumns=True,
            )
        no_shuffle_target = replace(
            self.target, partition_of=F.col(day_col), gather=False
        )
        if previous_digests is None:
            no_shuffle_target.replace(with_concurrent_writers(rows), marks)
        else:
            no_shuffle_target.rewrite(
                with_concurrent_writers(rows), changed_partitions, marks
            )
        return passthrough_df

    def _divided(self, days: Sequence[Row]) -> tuple[list[Row], DataFrame]:
        """Return the subset of `days` to store in the target, and the log rows for the remaining days."""
        if self._saves_nothing:
            return [], self._dated_log
        uncorrected_counts = {
            row.name: row.n for row in days if self.sparse and row.is_plain
        }
        # Every reader must scan the log for skipped days, so skipping is only worthwhile if they hold most of the rows.
        skipped_days = (
            uncorrected_counts
            if 2 * sum(uncorrected_counts.values()) > sum(row.n for row in days)
            else {}
        )
        passthrough_df = self._dated_log.filter(
            partition_filter(self.target.partition_col, skipped_days)
        )
        return [row for row in days if row.name not in skipped_days], passthrough_df

    @property
    def _saves_nothing(self) -> bool:
        """Whether the target is sparse and has no corrections, so it stays empty and the log scan can be skipped."""
        return self.sparse and self._lookup.size == 0

    @cached_property
    def _lookup(self) -> Lookup:
        return Lookup(
            self.winners, self.winners.drop("correction").columns, hashed=True
        )

    @property
    def _dated_log(self) -> DataFrame:
        """The log with the target's partition column. An existing column is reused to allow partition pruning."""
        day_col = self.target.partition_col
        return (
            self.log
            if day_col in self.log.columns
            else self.log.withColumn(day_col, self.target.partition_of)
        )

    @cached_property
    def _census(self) -> DataFrame:
        """Row count `n` and `digest` per day and key for corrected keys, and per day and Spark partition otherwise."""
        day_col = self.target.partition_col
        keys = self._lookup.keys
        log = self._dated_log.limit(0) if self._saves_nothing else self._dated_log
        joined_df = self._lookup.join(
            log.select(day_col, *keys, F.xxhash64(*keys, *self.watched).alias("_row"))
        )
        corrected_keys = (
            F.when(F.isnotnull("correction"), column(key)).alias(key) for key in keys
        )
        digest = F.sum(_summable_hash(F.col("_row"), F.col("correction"))).alias(
            "digest"
        )
        with_partition_id = joined_df.withColumn(
            "_piece", F.when(F.isnull("correction"), F.spark_partition_id())
        )
        stats = with_partition_id.groupBy(
            day_col, *corrected_keys, "correction", "_piece"
        ).agg(F.count("*").alias("n"), digest)
        return materialize(stats.drop("_piece"))

    def _joined(self, rows: DataFrame, days: Sequence[Row]) -> DataFrame:
        """Join the `rows` of `days` to their `correction`, shuffling at most once and avoiding small output files."""
        day_col = self.target.partition_col
        keys = self._lookup.keys
        total_rows = sum(row.n for row in days)
        if self._lookup.is_small:
            joined_df = self._lookup.join(rows)
            num_files = sum(max(1, row.pieces) for row in days)
            return (
                joined_df
                if total_rows > MIN_FILE_ROWS * num_files
                else self.target.gathered(joined_df)
            )

        # Assign dedicated tasks to each day so that the join's shuffle also clusters the rows for the write.
        tasks_per_day = {
            row.name: math.ceil(
                max(row.n / ROWS_PER_TASK, row.matches / MATCHES_PER_TASK)
            )
            for row in days
        }
        hot_key_threshold = max(ROWS_PER_TASK, _HOT_KEY_MIN_SHARE * total_rows)
        hot_key_hashes = (
            self.matches.filter(F.col("n") > hot_key_threshold)
            .agg(F.collect_set(F.xxhash64(*keys)))
            .first()[0]
        )

        def assign_buckets(num_tasks: Column, hot_key_buckets: Column) -> Column:
            return F.when(
                F.xxhash64(*keys).isin(hot_key_hashes), hot_key_buckets
            ).otherwise(F.array(F.pmod(F.hash(*keys), num_tasks)))

        matches = self.matches.drop("n", "digest")
        matches = dealt(
            matches,
            day_col,
            tasks_per_day,
            lambda num_tasks: assign_buckets(
                num_tasks, F.sequence(F.lit(0), num_tasks - 1)
            ),
        )
        rows = dealt(
            rows,
            day_col,
            tasks_per_day,
            lambda num_tasks: assign_buckets(
                num_tasks, F.array(F.spark_partition_id() % num_tasks)
            ),
        )
        return copartitioned_hash_join(rows, matches.drop(day_col), keys, "left")


def _summable_hash(*cols: Column) -> Column:
    """Hash the columns and cast to decimal so that summing across rows cannot overflow."""
    return F.xxhash64(*cols).cast("decimal(38, 0)")
