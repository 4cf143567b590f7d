"""Inject known faults into clean data to test whether a monitor detects them.

Each function returns an expression for the modified column. `condition` selects the affected rows, with
null treated as false. To affect a random fraction of rows, combine it with `RandomGenerator.chance`.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelvane.functions.draws import RandomGenerator
from modelvane.functions.values import ColumnOrName, column, is_finite
from modelvane.functions.windows import (
    DAY,
    MICROS_PER_SECOND,
    SECONDS,
    parse_timestamp,
    micros_between,
)


@dataclass(frozen=True)
class Timeline:
    """A test period of `days` zero-indexed days, with a change point and one anomalous day."""

    start: str | datetime
    days: int
    change_day: int
    bad_day: int
    models: tuple[str, str] = ("v1", "v2")

    def __post_init__(self) -> None:
        if self.days < 1:
            raise ValueError("a timeline needs at least one day")

    def spread(
        self, df: DataFrame, rng: RandomGenerator, time_col: str, model_col: str
    ) -> DataFrame:
        """Assign each row a random minute, then derive `day_index`, `is_late`, `is_bad_day` and that day's model."""
        elapsed_micros = micros_between(F.lit(parse_timestamp(self.start)), time_col)
        day_index = F.floor(elapsed_micros / (SECONDS[DAY] * MICROS_PER_SECOND)).cast(
            "int"
        )
        is_post_change = day_index >= self.change_day
        return df.withColumn(
            time_col, rng.minute("time", self.start, self.days)
        ).withColumns(
            {
                "day_index": day_index,
                "is_late": is_post_change,
                model_col: F.when(is_post_change, self.models[1]).otherwise(
                    self.models[0]
                ),
                "is_bad_day": day_index == self.bad_day,
            }
        )


def inject_covariate_drift(
    col_name: str, condition: Column, delta: float | Column, cap: float = math.inf
) -> Column:
    """Simulate covariate drift by adding `delta` and capping the result at `cap`. Missing values are unchanged."""
    value = column(col_name)
    return F.when(
        condition & is_finite(col_name), F.least(value + delta, F.lit(float(cap)))
    ).otherwise(value)


def inject_invalid_value(
    value: ColumnOrName, condition: Column, replacement: float | None
) -> Column:
    """Simulate a corrupt batch by replacing the value with an invalid one or null."""
    return F.when(condition, replacement).otherwise(column(value))


def flipped(label: ColumnOrName, condition: Column) -> Column:
    """Simulate label noise by swapping 0 and 1. Other labels are unchanged."""
    label = column(label)
    return F.when(condition & label.isin(0, 1), 1 - label).otherwise(label)


def inject_logit_bias(log_odds: ColumnOrName, condition: Column, bias: float) -> Column:
    """Simulate a miscalibrated model by adding `bias` to the logit."""
    return column(log_odds) + F.when(condition, bias).otherwise(0.0)
