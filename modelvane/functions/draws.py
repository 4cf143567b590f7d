"""Deterministic random values derived from a seed and a row key.

`rand()` depends on partitioning and row order, so a rerun or a retried task can change its values.
These expressions hash the key instead.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F

from modelvane.functions.values import ColumnOrName, column, literal_at, total
from modelvane.functions.windows import parse_timestamp

_FRACTION_BITS = 52
_MINUTES_PER_DAY = 1_440


@dataclass(frozen=True)
class RandomGenerator:
    """Generates random values for rows identified by `key`. Each `stream` name gives independent values."""

    key: ColumnOrName
    seed: int = 0

    def uniform(self, stream: str, low: float = 0.0, high: float = 1.0) -> Column:
        """Sample uniformly between `low` and `high`. The underlying unit sample is never exactly 0 or 1."""
        key_hash = F.xxhash64(column(self.key), F.lit(f"{self.seed}:{stream}"))
        unscaled = F.shiftrightunsigned(key_hash, 64 - _FRACTION_BITS) + 0.5
        return unscaled * ((high - low) / 2**_FRACTION_BITS) + low

    def integer(self, stream: str, count: int) -> Column:
        """Sample an integer from 0 to `count` - 1."""
        return F.floor(self.uniform(stream, high=count)).cast("int")

    def chance(self, stream: str, probability: float) -> Column:
        """Sample a boolean that is true with the given probability."""
        return self.uniform(stream) < probability

    def normal(self, stream: str, mean: float = 0.0, sd: float = 1.0) -> Column:
        """Sample from a normal distribution using the Box-Muller transform (Box and Muller 1958)."""
        radius = F.sqrt(F.ln(self.uniform(f"{stream}/radius")) * -2.0)
        return (
            radius * F.cos(self.uniform(f"{stream}/phase", high=math.tau)) * sd + mean
        )

    def lognormal(
        self, stream: str, mu: float, sigma: float, cap: float = math.inf
    ) -> Column:
        return F.least(F.exp(self.normal(stream, mu, sigma)), F.lit(float(cap)))

    def category(self, stream: str, weights: Mapping[str, float]) -> Column:
        """Sample a key from `weights` with probability proportional to its weight."""
        *boundaries, total_weight = accumulate(weights.values())
        sample = self.uniform(stream, high=total_weight)
        return literal_at(
            list(weights),
            total((sample >= boundary).cast("int") for boundary in boundaries),
        )

    def minute(self, stream: str, start: str | datetime, days: int) -> Column:
        """Sample a timestamp, in one-minute steps, from the `days` days beginning at `start`."""
        minutes = self.integer(stream, days * _MINUTES_PER_DAY).cast("long")
        return F.timestamp_seconds(
            minutes * 60 + int(parse_timestamp(start).timestamp())
        )
