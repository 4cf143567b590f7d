"""Half-open UTC time windows, computed with epoch arithmetic so they don't depend on the session time zone."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from modelvane.functions.values import ColumnOrName, column, named_struct

HOUR, DAY, WEEK, MONTH = GRANULARITIES = ("1 hour", "1 day", "1 week", "1 month")

SECONDS = {HOUR: 3_600, DAY: 86_400, WEEK: 604_800}
MICROS_PER_SECOND = 1_000_000

# Weekly windows are aligned to Monday, 5 January 1970.
_FIRST_MONDAY = 4 * SECONDS[DAY]


def parse_timestamp(timestamp: str | datetime) -> datetime:
    """Convert an ISO 8601 string or a datetime to a UTC datetime. Naive values are assumed to be UTC."""
    timestamp = (
        datetime.fromisoformat(timestamp) if isinstance(timestamp, str) else timestamp
    )
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )


def to_utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(column(timestamp)) / SECONDS[DAY])
    )


def utc_midnight(date: ColumnOrName) -> Column:
    """Return the timestamp at the start of a UTC date."""
    return F.timestamp_seconds(F.unix_date(column(date)).cast("long") * SECONDS[DAY])


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return F.unix_micros(column(end)) - F.unix_micros(column(start))


def time_slot(timestamp: ColumnOrName, duration: timedelta) -> Column:
    """Return the index of the time bucket containing `timestamp`. `duration` must be a whole number of seconds."""
    if duration <= timedelta(0) or duration.microseconds:
        raise ValueError(f"{duration} is not a positive whole number of seconds")
    return F.floor(F.unix_seconds(column(timestamp)) / duration.total_seconds())


def window_start(timestamp: ColumnOrName, granularity: str) -> Column:
    """Return the start of the window containing `timestamp`. Weeks start on Monday."""
    if granularity == MONTH:
        return utc_midnight(F.trunc(to_utc_date(timestamp), "month"))
    seconds = F.unix_seconds(column(timestamp))
    return F.timestamp_seconds(
        seconds - F.pmod(seconds - _FIRST_MONDAY, F.lit(SECONDS[granularity]))
    )


def time_window(timestamp: ColumnOrName, granularity: str) -> Column:
    """Return the window containing `timestamp` as a struct of `start` and `end`."""
    start = window_start(timestamp, granularity)
    if granularity == MONTH:
        return named_struct(
            start=start,
            end=utc_midnight(F.date_add(F.last_day(to_utc_date(timestamp)), 1)),
        )
    return named_struct(
        start=start,
        end=F.timestamp_seconds(F.unix_seconds(start) + SECONDS[granularity]),
    )


def time_window_per_row(
    timestamp: ColumnOrName, granularity: ColumnOrName, choices: Sequence[str]
) -> Column:
    """Like `time_window`, but with a per-row granularity, which must be one of `choices`."""
    if len(choices) == 1:
        return time_window(timestamp, choices[0])
    return F.coalesce(
        *(
            F.when(column(granularity) == choice, time_window(timestamp, choice))
            for choice in choices
        )
    )


def common_granularity(granularities: Sequence[str]) -> str:
    """Return the coarsest granularity that can be rolled up into all the given ones."""
    if len(set(granularities)) == 1:
        return granularities[0]
    return HOUR if HOUR in granularities else DAY
