"""Per-table high watermarks for a batch. ``None`` means the batch has no usable timestamp."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwarden.functions.file_names import file_day
from cardwarden.functions.times import day_start
from cardwarden.functions.versions import change_time
from cardwarden.ingest.transactions import validate_lines


def source_mark(changes: DataFrame) -> datetime | None:
    """Return the latest change time among captured source rows."""
    return _get_max_timestamp(changes, change_time())


def terminal_mark(lines: DataFrame) -> datetime | None:
    """Return the start of the latest snapshot day."""
    return _get_max_timestamp(
        lines.select("file_name").distinct(), day_start(file_day())
    )


def transaction_mark(lines: DataFrame) -> datetime | None:
    """Return the start of the latest parseable day, including lines rejected for their amount."""
    return _get_max_timestamp(validate_lines(lines), day_start("typed_date"))


def blacklist_mark(stored: DataFrame) -> datetime | None:
    """Return the latest entry time in the stored blacklist."""
    return _get_max_timestamp(stored, F.col("entry_dt"))


def _get_max_timestamp(df: DataFrame, timestamp: Column) -> datetime | None:
    return df.agg(F.max(timestamp)).first()[0]
