"""History merges, audits and views, each run on a directory of tables.

Jobs write to a sandbox warehouse, so the input directory is never modified.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwarden.functions.file_names import file_day
from cardwarden.functions.times import calendar_day, timestamp_literal
from cardwarden.functions.versions import change_time, is_open
from cardwarden.history import merging, timelines
from cardwarden.ingest.terminals import list_file_days
from cardwarden.operators.frames import union_by_name
from cardwarden.operators.versioning import (
    filter_changed_since,
    detect_key_changes,
    merge_changes_by_day,
)
from cardwarden.schemas import (
    ACCOUNTS,
    CARDS,
    CLIENTS,
    DIMENSIONS,
    SOURCE_DIMENSIONS,
    TERMINAL_FILES,
    TERMINALS,
    Dimension,
)
from cardwarden.session import run_concurrently
from cardwarden.sources.inbox import trial_inbox
from cardwarden.sources.tables import Tables, open_exports
from cardwarden.sources.warehouse import open_tables, create_sandbox_warehouse

# Defaults for sandbox runs, fixed so that no result depends on the wall clock.
SAMPLE_RUN_TIME = datetime(2024, 3, 3, 3)
SAMPLE_AS_OF_TIME = datetime(2024, 2, 15, 12)


def merge_client_history(
    spark: SparkSession, folder: str, run_time: datetime = SAMPLE_RUN_TIME
) -> DataFrame:
    """Merge updated, new, deleted and reinserted clients, and return the full updated history."""
    return _merge_and_read_history(open_exports(spark, folder), CLIENTS, run_time)


def merge_account_history(
    spark: SparkSession, folder: str, run_time: datetime = SAMPLE_RUN_TIME
) -> DataFrame:
    """Merge updated, new, deleted and reinserted accounts, and return the full updated history."""
    return _merge_and_read_history(open_exports(spark, folder), ACCOUNTS, run_time)


def merge_card_history(
    spark: SparkSession, folder: str, run_time: datetime = SAMPLE_RUN_TIME
) -> DataFrame:
    """Merge updated, new, deleted and reinserted cards, and return the full updated history."""
    return _merge_and_read_history(open_exports(spark, folder), CARDS, run_time)


def merge_terminal_history(spark: SparkSession, folder: str) -> DataFrame:
    """Merge pending terminal snapshots as versions, and return the full updated history."""
    exports = open_exports(spark, folder)
    inbox = trial_inbox(spark, {TERMINAL_FILES: exports.read(TERMINAL_FILES.raw)})
    draft = create_sandbox_warehouse(exports).draft()
    merging.merge_terminal_files(draft, inbox.waiting())
    return draft.publish().read(TERMINALS.history)


def merge_history_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Return the account history after merging changes with legacy, day-grained period ends."""
    exports = open_exports(spark, folder)
    history = exports.read(ACCOUNTS.history)
    watermark = exports.mark(ACCOUNTS.history)
    changes = filter_changed_since(exports.source(ACCOUNTS), watermark)
    return union_by_name(
        [
            history.filter(~is_open()),
            merge_changes_by_day(history, changes, ACCOUNTS, watermark),
        ]
    )


def resync_client_history(
    spark: SparkSession, folder: str, run_time: datetime = SAMPLE_RUN_TIME
) -> DataFrame:
    """Merge clients by comparing all rows, catching changes that watermark-based capture misses."""
    exports = open_exports(spark, folder)
    draft = create_sandbox_warehouse(exports).draft()
    merging.resync(draft, CLIENTS, exports.source(CLIENTS), run_time)
    return draft.publish().read(CLIENTS.history)


def client_attribute_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return an audit trail of client attribute changes, with change time and old and new value."""
    return timelines.find_attribute_changes(
        open_tables(spark, folder).read(CLIENTS.history), CLIENTS
    )


def card_ownership_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Return the periods in which each card belonged to an account, client and passport."""
    return timelines.build_ownership_timeline(open_tables(spark, folder).histories())


def portfolio_as_of(
    spark: SparkSession, folder: str, as_of: datetime = SAMPLE_AS_OF_TIME
) -> DataFrame:
    """Return each client's account and card counts as of a point in time."""
    return timelines.summarize_portfolio(open_tables(spark, folder).histories(), as_of)


def daily_live_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count live clients, accounts, cards and terminals at the end of each day of the past year."""
    tables = open_tables(spark, folder)
    return timelines.count_live_keys_by_day(
        _read_histories_by_dimension(tables), tables.report_day
    )


def _merge_and_read_history(
    exports: Tables, dimension: Dimension, run_time: datetime
) -> DataFrame:
    draft = create_sandbox_warehouse(exports).draft()
    merging.merge_source(draft, dimension, exports.source(dimension), run_time)
    return draft.publish().read(dimension.history)


def _read_histories_by_dimension(tables: Tables) -> dict[Dimension, DataFrame]:
    return {dimension: tables.read(dimension.history) for dimension in DIMENSIONS}
