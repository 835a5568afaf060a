"""Terminal file ingestion. Each day's files form one full snapshot of all terminals."""

from collections.abc import Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwarden.functions.file_names import file_day
from cardwarden.functions.times import calendar_day
from cardwarden.operators.frames import (
    collect_distinct_days,
    top_row_per_key,
    create_literal_df,
)
from cardwarden.operators.sizing import materialize_if_large
from cardwarden.schemas import TERMINALS


def list_file_days(lines: DataFrame) -> list[date]:
    """Return the distinct file days in ``lines``."""
    return collect_distinct_days(lines.select("file_name").distinct(), file_day())


def build_snapshots(lines: DataFrame, days: Sequence[date]) -> DataFrame:
    """Deduplicate the lines of ``days`` by ``file_day`` and terminal, keeping the last line."""
    dated_lines = lines.withColumn("file_day", file_day())
    is_requested_day = F.col("file_day").isin(*map(calendar_day, days))
    valid_lines = dated_lines.filter(is_requested_day & F.isnotnull(TERMINALS.key))
    latest_lines = top_row_per_key(
        valid_lines, ["file_day", TERMINALS.key], ["file_name", "line_no"]
    )
    return latest_lines.drop("file_name", "line_no")


def diff_snapshots(lines: DataFrame) -> DataFrame:
    """Return the terminals ``added``, ``changed`` or ``removed`` between consecutive snapshots."""
    days = list_file_days(lines)
    day_pairs = create_literal_df(
        lines.sparkSession, pairwise(days), "file_day date, next_day date"
    )
    attributes = F.struct(*TERMINALS.attributes)
    snapshots = materialize_if_large(build_snapshots(lines, days))
    new_snapshots = snapshots.filter(
        F.col("file_day").isin(*map(calendar_day, days[1:]))
    ).select("file_day", TERMINALS.key, attributes.alias("new"))
    old_snapshots = snapshots.join(day_pairs, "file_day").select(
        F.col("next_day").alias("file_day"), TERMINALS.key, attributes.alias("old")
    )
    old, new = F.col("old"), F.col("new")
    changes = new_snapshots.join(
        old_snapshots, ["file_day", TERMINALS.key], "full"
    ).filter(~old.eqNullSafe(new))
    change_type = (
        F.when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    return changes.select(
        "file_day",
        TERMINALS.key,
        change_type.alias("change_type"),
        *(
            F.col(side)[name].alias(name.replace("terminal", side))
            for side in ("old", "new")
            for name in TERMINALS.attributes
        ),
    )
