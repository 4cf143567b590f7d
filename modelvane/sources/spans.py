"""Time ranges covered by a batch, used to prune reads of a stored log."""

from __future__ import annotations

import math
from collections.abc import Collection, Iterator, Mapping
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from modelvane.functions.values import quoted

_MINUTES_PER_DAY = 1_440
_EPOCH = date(1970, 1, 1)


@dataclass(frozen=True)
class DailyTimeRanges(Collection[str]):
    """A set of UTC days, each with an inclusive time range in minutes since the epoch.

    Rows with a null timestamp have a separate entry with null bounds.
    """

    minutes: Mapping[str, tuple[int, int] | tuple[None, None]]

    def __iter__(self) -> Iterator[str]:
        return iter(self.minutes)

    def __len__(self) -> int:
        return len(self.minutes)

    def __contains__(self, day: object) -> bool:
        return day in self.minutes

    def on_days(self, days: Collection[str]) -> DailyTimeRanges:
        return DailyTimeRanges(
            {day: span for day, span in self.minutes.items() if day in days}
        )

    def reaching(self, offset: timedelta) -> DailyTimeRanges:
        """Return the non-null ranges extended by `offset`: forward if positive, backward if negative."""
        offset_minutes = math.ceil(abs(offset) / timedelta(minutes=1))
        lookback, lookahead = (
            (offset_minutes, 0) if offset < timedelta(0) else (0, offset_minutes)
        )
        bounds_by_day: dict[str, list[int]] = {}
        for first, last in (span for span in self.minutes.values() if None not in span):
            for epoch_day in range(
                (first - lookback) // _MINUTES_PER_DAY,
                (last + lookahead) // _MINUTES_PER_DAY + 1,
            ):
                day_start = epoch_day * _MINUTES_PER_DAY
                bounds = max(first - lookback, day_start), min(
                    last + lookahead, day_start + _MINUTES_PER_DAY - 1
                )
                bounds_by_day.setdefault(str(_EPOCH + timedelta(epoch_day)), []).extend(
                    bounds
                )
        return DailyTimeRanges(
            {day: (min(bounds), max(bounds)) for day, bounds in bounds_by_day.items()}
        )

    def cover(self, minute_col: str) -> Column:
        """Build a predicate for rows within any of the ranges, in a form that supports Parquet pushdown."""
        conditions = (
            "IS NULL" if first is None else f"BETWEEN {first} AND {last}"
            for first, last in self.minutes.values()
        )
        return F.expr(
            " OR ".join(f"{quoted(minute_col)} {condition}" for condition in conditions)
            or "false"
        )
