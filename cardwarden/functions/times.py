"""Arithmetic on ``timestamp_ntz`` that is independent of the session time zone.

``date_trunc``, ``unix_timestamp`` and plain ``datetime`` literals all convert to zoned time, and
would shift transactions that fall into a daylight-saving gap.
"""

from collections.abc import Collection
from datetime import date, datetime, time

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def timestamp_literal(value: date | None) -> Column:
    """Return a ``timestamp_ntz`` literal; a date is converted to midnight."""
    return F.lit(value and value.isoformat()).cast("timestamp_ntz")


def calendar_day(day: date | None) -> Column:
    """Return a ``date`` literal. Plain ``lit`` would fail on years before 1000."""
    return timestamp_literal(day).cast("date")


def interval_seconds(seconds: int) -> Column:
    """Return an interval literal of the given number of seconds."""
    return F.expr(f"INTERVAL {seconds} SECOND")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of whole seconds from ``start`` to ``end``."""
    return (end - start).cast("bigint")


def epoch_seconds(column: str) -> Column:
    """Convert a timestamp to epoch seconds, for range frames and fixed-size time buckets."""
    return seconds_between(timestamp_literal(date(1970, 1, 1)), F.col(column))


def day_start(column: Column | str) -> Column:
    """Truncate a timestamp to the start of its day."""
    return F.to_date(column).cast("timestamp_ntz")


def hour_start(column: str) -> Column:
    """Truncate a timestamp to the start of its hour."""
    return day_start(column) + F.hour(column) * interval_seconds(HOUR)


def day_end_exclusive(day: date) -> Column:
    """Return the exclusive upper bound of ``day``: the start of the next day."""
    return timestamp_literal(day) + interval_seconds(DAY)


def is_on_days(column: str, days: Collection[date], lookahead: int = 0) -> Column:
    """Check whether a timestamp is on one of ``days`` or in the ``lookahead`` seconds after one.

    The range predicate lets Parquet skip row groups, and is sufficient for consecutive days.
    """
    if not days:
        return F.lit(False)
    ts = F.col(column)
    in_range = (ts >= timestamp_literal(min(days))) & (
        ts < day_end_exclusive(max(days)) + interval_seconds(lookahead)
    )
    if len(set(days)) > (max(days) - min(days)).days:
        return in_range
    day_literals = list(map(calendar_day, days))
    return in_range & (
        F.to_date(ts).isin(day_literals)
        | F.to_date(ts - interval_seconds(lookahead)).isin(day_literals)
    )


def shift_day(day: date, days: int) -> date:
    """Add ``days`` to a date, clamping to the valid range so sentinel dates don't overflow."""
    return date.fromordinal(min(max(day.toordinal() + days, 1), date.max.toordinal()))


def midnight(day: date) -> datetime:
    """Return the start of ``day`` as a ``datetime``."""
    return datetime.combine(day, time())
