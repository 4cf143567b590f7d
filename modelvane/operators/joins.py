"""Null-safe equi-joins that keep partitions balanced when join keys are skewed."""

from __future__ import annotations

import math
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
    VariantType,
)

from modelvane.functions.values import column, quoted, total
from modelvane.session import materialize, run_concurrently

# Session config key and default for the maximum size of a broadcast table, in bytes.
BROADCAST_THRESHOLD_CONF = "spark.modelvane.broadcastBytes"
DEFAULT_BROADCAST_THRESHOLD_BYTES = 64 * 2**20

# Per-row overhead in a broadcast hash table.
_HASH_ENTRY_BYTES = 96

# Approximate build-side size per task in a shuffled hash join.
MAX_HASH_BUILD_BYTES = 32 * 2**20

# Column holding the ID of the partition a row is assigned to.
TASK_COL = "_task"

# A hot key accounts for at least this fraction of a table's rows, so there are at most 1,000 hot keys.
HOT_KEY_MIN_SHARE = 0.001
HOT_KEY_MIN_ROWS = 100
MAX_SALTS = 4_096


def join_on(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner, left, left_semi or left_anti join on `keys`, keeping the key columns of `left`."""
    right_aliases = {key: f"_right{index}" for index, key in enumerate(keys)}
    condition = F.expr(
        " AND ".join(
            f"{quoted(key)} <=> {alias}" for key, alias in right_aliases.items()
        )
        or "true"
    )
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def copartitioned_hash_join(
    probe_df: DataFrame, build_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Hash join inputs co-partitioned by TASK_COL, like `join_on`. Each `build_df` partition must fit in memory."""
    right_aliases = {
        key: f"_right{index}" for index, key in enumerate([TASK_COL, *keys])
    }
    conditions = [
        F.col(TASK_COL) == F.col(right_aliases[TASK_COL]),
        *(column(key).eqNullSafe(F.col(right_aliases[key])) for key in keys),
    ]
    return probe_df.join(
        build_df.withColumnsRenamed(right_aliases).hint("shuffle_hash"), conditions, how
    ).drop(TASK_COL, *right_aliases.values())


@dataclass(frozen=True)
class Lookup:
    """A lookup `table` with one row per key, for joins with large, possibly skewed DataFrames.

    The table's size is estimated once, and it is broadcast if small enough. Otherwise both sides are shuffled,
    and the left side's hot keys are salted. The table is read several times, so it should be materialized.
    With `hashed`, the sort-merge join is replaced by a shuffled hash join whose build partitions fit in memory.
    """

    table: DataFrame
    keys: Sequence[str]
    hashed: bool = False

    @cached_property
    def size(self) -> int:
        """Estimated size of the table as a hash table, in bytes."""
        return estimate_size_bytes(self.table, _HASH_ENTRY_BYTES)

    @cached_property
    def is_small(self) -> bool:
        """Whether the table is small enough to broadcast."""
        return self.size <= _broadcast_limit(self.table)

    def join(
        self, df: DataFrame, how: str = "left", keys_df: DataFrame | None = None
    ) -> DataFrame:
        """Join `df` to the table. Pass its join keys as `keys_df`, if available, to avoid scanning `df` for hot keys."""
        if self.is_small:
            return join_on(df, F.broadcast(self.table), self.keys, how)
        hot_hashes = find_hot_key_hashes(df if keys_df is None else keys_df, self.keys)
        join_func = (
            partial(_hash_join, right_bytes=self.size) if self.hashed else _merge_join
        )
        return _salted_join(
            df, self.table, self.keys, how, hot_hashes, set(), join_func
        )


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Materialize `lookup_df` and join `df` to it using `Lookup`."""
    return Lookup(materialize(lookup_df), keys).join(df, how)


def partial_broadcast_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Perform a left `lookup_join` when `df` is cheaper to read twice than to shuffle. `df` must be deterministic.

    If the lookup table is too large, its most frequently referenced entries are broadcast, up to the threshold.
    Only the remaining rows, which contain no hot keys, are shuffled, and they are not sorted.
    """
    lookup = Lookup(materialize(lookup_df), keys)
    if lookup.is_small:
        return lookup.join(df)
    # Use eight frequency tiers per doubling of a key's row count, which gives a few hundred tiers at most.
    key_tiers = df.groupBy(*keys).agg(F.floor(8 * F.log2(F.count("*"))).alias("_tier"))
    entries = materialize(_merge_join(key_tiers, lookup.table, keys, "left"))
    tier_bytes = dict(
        entries.groupBy("_tier")
        .agg(F.sum(_row_bytes(lookup_df) + _HASH_ENTRY_BYTES))
        .collect()
    )
    tiers = sorted(tier_bytes, reverse=True)
    threshold = _broadcast_limit(df)
    broadcast_tiers = [
        tier
        for tier, cumulative_bytes in zip(tiers, accumulate(map(tier_bytes.get, tiers)))
        if cumulative_bytes <= threshold
    ]
    if not broadcast_tiers:
        return lookup.join(df)
    is_frequent = F.col("_tier") >= broadcast_tiers[-1]
    frequent_df = F.broadcast(entries.filter(is_frequent).drop("_tier"))
    rare_df = entries.filter(~is_frequent).drop("_tier")
    joined_df = join_on(df, frequent_df, keys)
    if broadcast_tiers == tiers:
        return joined_df
    return joined_df.union(
        _hash_join(
            join_on(df, frequent_df, keys, "left_anti"),
            rare_df,
            keys,
            "left",
            sum(tier_bytes.values()),
        )
    )


def skew_aware_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Perform an inner join, broadcasting `right` if it is small and otherwise salting hot keys on either side."""
    if fits_broadcast(right):
        return join_on(left, F.broadcast(right), keys)
    left_hot_hashes, right_hot_hashes = run_concurrently(
        left.sparkSession,
        lambda: find_hot_key_hashes(left, keys),
        lambda: find_hot_key_hashes(right, keys),
    )
    return _salted_join(
        left,
        right,
        keys,
        "inner",
        left_hot_hashes,
        right_hot_hashes - left_hot_hashes,
        _merge_join,
    )


def fits_broadcast(df: DataFrame) -> bool:
    return estimate_size_bytes(df, _HASH_ENTRY_BYTES) <= _broadcast_limit(df)


def estimate_size_bytes(df: DataFrame, row_overhead: int = 0) -> int:
    """Estimate the in-memory size of `df` from its values, adding `row_overhead` bytes per row."""
    return df.agg(F.sum(_row_bytes(df) + row_overhead)).first()[0] or 0


def find_hot_key_hashes(df: DataFrame, keys: Sequence[str]) -> set[int]:
    """Find the hashes of hot keys using frequent-item sketches. Only the sketches are shuffled."""
    shards = (
        df.select(_key_hash(keys).alias("hash"))
        .groupBy(F.pmod("hash", F.lit(64)))
        .agg(
            F.count("*").alias("n"), F.expr("approx_top_k(hash, 32, 128)").alias("top")
        )
        .collect()
    )
    min_count = max(
        HOT_KEY_MIN_ROWS, HOT_KEY_MIN_SHARE * sum(shard.n for shard in shards)
    )
    return {
        entry["item"]
        for shard in shards
        for entry in shard.top
        if entry["count"] >= min_count
    }


def deduplicate_hot_rows(df: DataFrame) -> DataFrame:
    """Deduplicate very frequent rows, reducing them map-side. All other rows pass through without a shuffle."""
    is_hot = _key_hash(df.columns).isin(
        hot_hashes := sorted(find_hot_key_hashes(df, df.columns))
    )
    return df.filter(~is_hot).union(df.filter(is_hot).distinct()) if hot_hashes else df


def _broadcast_limit(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(
            BROADCAST_THRESHOLD_CONF, str(DEFAULT_BROADCAST_THRESHOLD_BYTES)
        )
    )


def _shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _merge_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    # `right` is known to be large. The hint prevents a broadcast if Spark underestimates its size.
    return join_on(left, right.hint("merge"), keys, how)


def _hash_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str, right_bytes: int
) -> DataFrame:
    n_partitions = max(
        _shuffle_partitions(left), math.ceil(right_bytes / MAX_HASH_BUILD_BYTES)
    )
    partition_id = F.pmod(_key_hash(keys), F.lit(n_partitions)).cast("int")
    left, right = (
        df.withColumn(TASK_COL, partition_id).repartitionById(n_partitions, TASK_COL)
        for df in (left, right)
    )
    return copartitioned_hash_join(left, right, keys, how)


def _salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    left_hot_hashes: Collection[int],
    right_hot_hashes: Collection[int],
    join_func: Callable[[DataFrame, DataFrame, Sequence[str], str], DataFrame],
) -> DataFrame:
    if not left_hot_hashes and not right_hot_hashes:
        return join_func(left, right, keys, how)
    # Use several salts per partition so that salted keys hash evenly across partitions.
    n_salts = min(MAX_SALTS, 8 * _shuffle_partitions(left))

    def add_salt(
        df: DataFrame,
        hashes_to_salt: Collection[int],
        hashes_to_replicate: Collection[int],
    ) -> DataFrame:
        # Salt by input partition ID: it separates even identical rows and is stable across task retries.
        key_hash = _key_hash(keys)
        salt = F.when(
            key_hash.isin(sorted(hashes_to_salt)), F.spark_partition_id() % n_salts
        ).otherwise(0)
        all_salts = F.sequence(F.lit(0), F.lit(n_salts - 1))
        row_salts = F.when(
            key_hash.isin(sorted(hashes_to_replicate)), all_salts
        ).otherwise(F.array("_salt"))
        return df.withColumn("_salt", salt).withColumn("_salt", F.explode(row_salts))

    salted_dfs = add_salt(left, left_hot_hashes, right_hot_hashes), add_salt(
        right, right_hot_hashes, left_hot_hashes
    )
    return join_func(*salted_dfs, [*keys, "_salt"], how).drop("_salt")


def _key_hash(keys: Sequence[str]) -> Column:
    """Hash the keys as strings, so both sides match even if one uses int and the other bigint."""
    return F.xxhash64(*(column(key).cast("string") for key in keys))


def _row_bytes(df: DataFrame) -> Column:
    return total(
        _value_bytes(column(field.name), field.dataType) for field in df.schema
    )


def _value_bytes(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StringType | BinaryType):
        payload_bytes = F.octet_length(value)
    elif isinstance(data_type, StructType):
        payload_bytes = total(
            _value_bytes(value[field.name], field.dataType) for field in data_type
        )
    elif isinstance(data_type, ArrayType | MapType | VariantType):
        payload_bytes = F.octet_length(F.to_json(value))
    else:
        return F.lit(8)
    return F.coalesce(payload_bytes.cast("long"), F.lit(0)) + 16
