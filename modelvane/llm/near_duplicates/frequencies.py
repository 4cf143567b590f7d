"""Aggregate shingle counts across shards and send each shard the global totals for its own shingles.

Counts are sent in packets, one per hash range, and totals are returned in the order the counts were sent. If every
shard wrote to as many ranges as there are shards, packets would shrink as the corpus grows, and a common shingle
would cause skew by sending a row from every shard to a single task.

To avoid this, packets are routed through a butterfly network. Shards and aggregation nodes are numbered in base
`radix`. At each level, a shingle is routed by replacing one more digit of the node id with a digit of its hash, and
counts for the same shingle are summed along the way. Each node therefore receives at most `radix` packets, whose
combined size is about one shard's output. The network uses the fewest levels that `fan_out` allows, and its
topology does not affect the totals.
"""

from __future__ import annotations

from bisect import bisect_left
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from modelvane.llm.arrays import as_binary, flatten_binary, lengths_to_offsets

PACKET_SCHEMA = "sender int, receiver int, hashes binary, counts binary"
_REPLY_SCHEMA = "sender int, receiver int, totals binary"

# Number of low-order bytes sent per hash. The id of the first receiving node substitutes for the high bits.
_SENT_BYTES = 6


@dataclass(frozen=True)
class ButterflyNetwork:
    """A network with `levels` layers of aggregation nodes, each with fan-out `radix`, run on `n_tasks` tasks."""

    radix: int
    levels: int
    n_tasks: int

    @classmethod
    def between(cls, n_shards: int, fan_out: int, max_tasks: int) -> ButterflyNetwork:
        levels = next(levels for levels in count(1) if fan_out**levels >= n_shards)
        radix = bisect_left(
            range(fan_out + 1), n_shards, key=lambda radix: radix**levels
        )
        return cls(radix, levels, min(n_shards, max_tasks))

    def dealt(self, df: DataFrame, id_col: str) -> DataFrame:
        """Repartition by id rather than by hash, so that shards or nodes are spread evenly across tasks."""
        return df.repartitionById(self.n_tasks, id_col)

    def packets(
        self, sender: int, hashes: np.ndarray, counts: np.ndarray, level: int = 0
    ) -> pa.Table:
        """Split a shard's or node's `hashes` (sorted ascending) and their `counts` into one packet per receiver."""
        high_bits = hashes >> (8 * _SENT_BYTES - 32 if level else 32)
        digits = (high_bits * np.uint64(self.radix ** max(level, 1)) >> 32) % self.radix
        unique_digits, sizes = np.unique(digits.astype(np.int32), return_counts=True)
        stride = self.radix**level
        offsets = lengths_to_offsets(sizes)
        low_bytes = hashes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :_SENT_BYTES]
        return pa.table(
            {
                "sender": np.full(len(unique_digits), sender, np.int32),
                "receiver": sender
                + (unique_digits - sender // stride % self.radix) * stride,
                "hashes": as_binary(low_bytes.ravel(), offsets * _SENT_BYTES),
                "counts": as_binary(counts.astype(np.float32), offsets),
            }
        )

    def replies(self, packets: DataFrame, level: int = 1) -> GroupedData:
        """Aggregate `packets` and return the replies grouped by sender. Read each group with `decode_totals`."""

        def reply_with_totals(received):
            node = _AggregationNode.of(received)
            return node.replies(node.counts)

        def forward_packets(received):
            node = _AggregationNode.of(received)
            return self.packets(
                received["receiver"][0].as_py(), node.hashes, node.counts, level
            )

        def relay_replies(received, replies):
            return _AggregationNode.of(received).replies(decode_totals(replies))

        nodes = self.dealt(packets, "receiver").groupBy("receiver")
        if level == self.levels:
            replies = nodes.applyInArrow(reply_with_totals, _REPLY_SCHEMA)
        else:
            downstream_replies = self.replies(
                nodes.applyInArrow(forward_packets, PACKET_SCHEMA), level + 1
            )
            replies = nodes.cogroup(downstream_replies).applyInArrow(
                relay_replies, _REPLY_SCHEMA
            )
        return self.dealt(replies, "sender").groupBy("sender")


def decode_totals(replies: pa.Table) -> np.ndarray:
    """Decode one sender's replies into the global total for each hash, in the order the hashes were sent."""
    totals, _ = flatten_binary(replies.sort_by("receiver")["totals"], np.float32)
    return totals


@dataclass(frozen=True)
class _AggregationNode:
    """The distinct `hashes` and summed `counts` of the `received` packets. `which` maps packet entries to `hashes`."""

    received: pa.Table
    hashes: np.ndarray
    counts: np.ndarray
    which: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, received: pa.Table) -> _AggregationNode:
        counts, offsets = flatten_binary(received["counts"], np.float32)
        padded = np.zeros((len(counts), 8), np.uint8)
        padded[:, :_SENT_BYTES] = flatten_binary(received["hashes"])[0].reshape(
            -1, _SENT_BYTES
        )
        hashes, inverse_indices = np.unique(
            padded.view("<u8").ravel(), return_inverse=True
        )
        return cls(
            received,
            hashes,
            np.bincount(inverse_indices, counts),
            inverse_indices,
            offsets,
        )

    def replies(self, totals: np.ndarray) -> pa.Table:
        """Build one reply per received packet from `totals`, which must be aligned with `hashes`."""
        packed = as_binary(totals.astype(np.float32)[self.which], self.offsets)
        return self.received.select(["sender", "receiver"]).append_column(
            "totals", packed
        )
