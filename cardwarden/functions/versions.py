"""Predicates on source rows and SCD Type 2 history versions.

A version is valid from ``effective_from`` to ``effective_to`` inclusive, at one-second precision.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardwarden.functions.times import (
    day_end_exclusive,
    timestamp_literal,
    interval_seconds,
)
from cardwarden.schemas import LIVE, OPEN_END

PERIOD_COLUMNS = ["effective_from", "effective_to"]


def change_time() -> Column:
    """Return a source row's update time, falling back to its creation time."""
    return F.coalesce("update_dt", "create_dt")


def is_open() -> Column:
    """Check whether the version is open-ended, regardless of its deletion flag."""
    return F.col("effective_to") == timestamp_literal(OPEN_END)


def is_live() -> Column:
    """Check whether the version represents an existing key rather than a deletion."""
    return F.col("deleted_flg") == LIVE


def is_current() -> Column:
    """Check whether the version is open-ended and not deleted."""
    return is_open() & is_live()


def has_period() -> Column:
    """Check whether the validity period covers at least one second."""
    return F.col("effective_from") <= F.col("effective_to")


def period_end_exclusive() -> Column:
    """Return the exclusive upper bound of the validity period."""
    return F.col("effective_to") + interval_seconds(1)


def covers(ts: Column) -> Column:
    """Check whether the validity period contains ``ts``."""
    return (F.col("effective_from") <= ts) & (ts < period_end_exclusive())


def overlaps_days(first_day: date, last_day: date) -> Column:
    """Check whether the validity period overlaps the given inclusive date range."""
    start, end = map(F.col, PERIOD_COLUMNS)
    return (end >= timestamp_literal(first_day)) & (start < day_end_exclusive(last_day))


def end_before(next_start: Column) -> Column:
    """Return a version's end: one second before ``next_start``, or ``OPEN_END`` if that is null."""
    return F.coalesce(next_start - interval_seconds(1), timestamp_literal(OPEN_END))
