"""Load jobs and delivery checks, each run on a directory of tables.

Jobs write to a sandbox warehouse, so the input directory is never modified.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cardwarden.ingest import controls, loading, marks
from cardwarden.ingest.blacklist import get_first_listings
from cardwarden.ingest.terminals import diff_snapshots
from cardwarden.ingest.transactions import get_rejected_lines
from cardwarden.operators.frames import create_literal_df, union_by_name
from cardwarden.operators.versioning import filter_changed_since
from cardwarden.schemas import (
    BLACKLIST_FILES,
    CLIENTS,
    FACT_BLACKLIST,
    FACT_TRANSACTIONS,
    FILE_KINDS,
    META_LOADING,
    QUARANTINE,
    SOURCE_DIMENSIONS,
    TERMINAL_FILES,
    TERMINALS,
    TRANSACTION_FILES,
)
from cardwarden.session import run_concurrently
from cardwarden.sources.inbox import trial_inbox
from cardwarden.sources.tables import open_exports
from cardwarden.sources.warehouse import open_tables, create_sandbox_warehouse


def load_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Land, parse and append the transaction files, and return the appended facts."""
    exports = open_exports(spark, folder)
    inbox = trial_inbox(spark, {TRANSACTION_FILES: exports.read(TRANSACTION_FILES.raw)})
    draft = create_sandbox_warehouse(exports).draft()
    loading.load_transaction_files(draft, inbox.waiting())
    return draft.publish().read_apart_from(draft.base, FACT_TRANSACTIONS)


def transaction_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine lines with an unparseable date or amount, and return them with the reason."""
    exports = open_exports(spark, folder)
    draft = create_sandbox_warehouse(exports).draft()
    draft.overwrite(QUARANTINE, get_rejected_lines(exports.read(TRANSACTION_FILES.raw)))
    quarantined = draft.publish().read(QUARANTINE)
    return quarantined.select(
        "file_name", "line_no", "trans_id", "trans_date", "amt", "reason"
    )


def upsert_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the delivered lines by id, and return the updated fact table."""
    exports = open_exports(spark, folder)
    draft = create_sandbox_warehouse(exports).draft()
    loading.upsert_transaction_lines(draft, exports.read(TRANSACTION_FILES.raw))
    return draft.publish().facts()


def load_blacklist(spark: SparkSession, folder: str) -> DataFrame:
    """Land and load the cumulative blacklist files, keeping the first entry for each passport."""
    exports = open_exports(spark, folder)
    inbox = trial_inbox(spark, {BLACKLIST_FILES: exports.read(BLACKLIST_FILES.raw)})
    draft = create_sandbox_warehouse(exports).draft()
    loading.load_blacklist_files(draft, inbox.waiting())
    return draft.publish().read(FACT_BLACKLIST)


def advance_marks(spark: SparkSession, folder: str) -> DataFrame:
    """Advance every watermark based on the pending data, and return the old and new values."""
    exports = open_exports(spark, folder)
    batches = {
        dimension.history: (
            marks.source_mark,
            filter_changed_since(
                exports.source(dimension), exports.mark(dimension.history)
            ),
        )
        for dimension in SOURCE_DIMENSIONS
    } | {
        TERMINALS.history: (marks.terminal_mark, exports.read(TERMINAL_FILES.raw)),
        FACT_TRANSACTIONS: (
            marks.transaction_mark,
            exports.read(TRANSACTION_FILES.raw),
        ),
        FACT_BLACKLIST: (
            marks.blacklist_mark,
            get_first_listings(exports.read(BLACKLIST_FILES.raw)),
        ),
    }
    tracked_tables = [table for table in batches if table.name in exports.marks]
    batch_watermarks = run_concurrently(
        spark, *(partial(*batches[table]) for table in tracked_tables)
    )

    draft = create_sandbox_warehouse(exports).draft()
    for table, watermark in zip(tracked_tables, batch_watermarks):
        draft.advance_mark(table, watermark)
    watermarks_by_table = {
        table.name: watermark
        for table, watermark in zip(tracked_tables, batch_watermarks)
    }
    watermarks_df = create_literal_df(
        spark,
        [
            (name, old_watermark.last_update, watermarks_by_table.get(name))
            for name, old_watermark in exports.marks.items()
        ],
        "tablename string, old_mark timestamp_ntz, batch_mark timestamp_ntz",
    )
    return watermarks_df.join(
        draft.publish().read(META_LOADING).drop("dbname"), "tablename"
    )


def check_file_drops(spark: SparkSession, folder: str) -> DataFrame:
    """Check before loading that every pending day has exactly one file of each kind."""
    exports = open_exports(spark, folder)
    lines_by_kind = {kind: exports.read(kind.raw) for kind in FILE_KINDS}
    return controls.check_delivery_statuses(
        lines_by_kind, exports.mark(TERMINALS.history)
    )


def check_staging_widths(spark: SparkSession, folder: str) -> DataFrame:
    """Find delivered values that are too long for the declared column widths."""
    exports = open_exports(spark, folder)
    return union_by_name(
        controls.find_overlong_values(kind, exports.read(kind.raw))
        for kind in FILE_KINDS
    )


def file_control_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Compute control totals per transaction file for reconciliation with the sender."""
    exports = open_exports(spark, folder)
    return controls.compute_control_totals(
        exports.read(TRANSACTION_FILES.raw), exports.facts()
    )


def delivery_delays(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize transaction delivery delays, which show how long a report stays provisional."""
    return controls.summarize_delivery_delays(
        open_exports(spark, folder).read(TRANSACTION_FILES.raw)
    )


def blacklist_withdrawals(spark: SparkSession, folder: str) -> DataFrame:
    """List passports that were removed from the blacklist but would still raise alerts."""
    exports = open_exports(spark, folder)
    lines = exports.read(BLACKLIST_FILES.raw)
    clients = exports.read(CLIENTS.history)
    return controls.find_withdrawn_passports(lines, clients)


def duplicate_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate transaction ids, and report whether their rows conflict."""
    return controls.find_duplicate_ids(open_tables(spark, folder).facts())


def terminal_snapshot_changes(spark: SparkSession, folder: str) -> DataFrame:
    """List the terminals added, changed and removed between consecutive snapshots."""
    return diff_snapshots(open_exports(spark, folder).read(TERMINAL_FILES.raw))
