"""Stage source changes and merge them into a draft's SCD Type 2 history tables."""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwarden.functions.file_names import file_day
from cardwarden.functions.times import calendar_day, midnight, timestamp_literal
from cardwarden.history.quality import disagreements
from cardwarden.ingest.loading import stage_files
from cardwarden.ingest.marks import source_mark
from cardwarden.ingest.terminals import list_file_days, build_snapshots
from cardwarden.operators.sizing import materialize_if_large
from cardwarden.operators.versioning import (
    filter_changed_since,
    to_open_versions,
    merge_snapshots,
    merge_source_changes,
    supersede_open_versions,
)
from cardwarden.schemas import (
    STATE_PARTITION,
    OPEN_STATE,
    TERMINAL_FILES,
    TERMINALS,
    Dimension,
)
from cardwarden.session import run_concurrently
from cardwarden.sources.inbox import Delivery
from cardwarden.sources.scratch import materialize
from cardwarden.sources.warehouse import Draft


def stage_changes(draft: Draft, dimension: Dimension, source: DataFrame) -> DataFrame:
    """Overwrite a dimension's staging table with the source rows changed since its watermark."""
    draft.overwrite(
        dimension.staging, filter_changed_since(source, draft.mark(dimension.history))
    )
    return draft.read(dimension.staging)


def stage_keys(draft: Draft, dimension: Dimension, source: DataFrame) -> DataFrame:
    """Overwrite a dimension's key snapshot, the only way to detect hard deletes in the source."""
    draft.overwrite(dimension.key_snapshot, source.select(dimension.key).dropna())
    return draft.read(dimension.key_snapshot)


def stage_source_table(
    draft: Draft, dimension: Dimension, source: DataFrame
) -> list[DataFrame]:
    """Stage a source table's changed rows and all its keys, and return both."""
    return run_concurrently(
        draft.spark,
        lambda: stage_changes(draft, dimension, source),
        lambda: stage_keys(draft, dimension, source),
    )


def merge_source(
    draft: Draft,
    dimension: Dimension,
    source: DataFrame,
    run_time: datetime,
    close_by_day: bool = False,
) -> None:
    """Merge a source table's updated, inserted, deleted and reinserted keys into its history.

    With ``close_by_day``, the previous version ends before the change date, as in the legacy loader.
    """
    table = dimension.history
    changes, keys = stage_source_table(draft, dimension, source)
    merged = merge_source_changes(
        draft.read(table),
        changes,
        keys,
        source,
        dimension,
        draft.mark(table),
        run_time,
        close_by_day,
    )
    run_concurrently(
        draft.spark,
        lambda: _replace_open_versions(draft, dimension, merged),
        lambda: draft.advance_mark(table, source_mark(changes)),
    )


def merge_terminal_files(draft: Draft, deliveries: Iterable[Delivery]) -> None:
    """Merge delivered terminal snapshots into the terminal history."""
    merge_terminal_lines(draft, stage_files(draft, TERMINAL_FILES, deliveries))


def merge_terminal_lines(draft: Draft, lines: DataFrame) -> None:
    """Apply only the snapshots dated after the watermark, so reruns are idempotent."""
    table = TERMINALS.history
    days = [day for day in list_file_days(lines) if midnight(day) > draft.mark(table)]
    if not days:
        return
    merged = merge_snapshots(
        draft.read(table), build_snapshots(lines, days), days, TERMINALS
    )
    latest_snapshot = lines.filter(file_day() == calendar_day(days[-1]))
    run_concurrently(
        draft.spark,
        lambda: _replace_open_versions(draft, TERMINALS, merged),
        lambda: stage_keys(draft, TERMINALS, latest_snapshot),
    )
    draft.advance_mark(table, midnight(days[-1]))


def resync(
    draft: Draft, dimension: Dimension, source: DataFrame, run_time: datetime
) -> None:
    """Merge a source table, then reconcile any remaining differences using the source's values.

    Watermark-based change capture misses changes with a backdated or missing timestamp. A full
    comparison finds them, at the cost of a full scan. Their actual change time is unknown, so the
    new versions start at ``run_time``; the watermark stays at the source's latest change time.
    """
    source = materialize_if_large(source)
    merge_source(draft, dimension, source, run_time)
    table, key = dimension.history, dimension.key
    open_rows = draft.read(table, F.col(STATE_PARTITION.name) == OPEN_STATE)
    mismatches = disagreements(open_rows, source, dimension, draft.mark(table))
    missed_changes = source.join(
        mismatches.select(F.col("entity_key").alias(key)), key, "left_semi"
    )
    versions = materialize(
        to_open_versions(missed_changes, dimension, timestamp_literal(run_time))
    )
    _replace_open_versions(
        draft, dimension, supersede_open_versions(open_rows, versions, key)
    )


def _replace_open_versions(
    draft: Draft, dimension: Dimension, merged: DataFrame
) -> None:
    """Overwrite the open partition. Closed rows are partitioned separately and written only once."""
    draft.replace_partitions(dimension.history, merged, [OPEN_STATE])
