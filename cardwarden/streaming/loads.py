"""Streaming jobs that ingest raw lines from input files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwarden.functions.parsing import trim_to_null
from cardwarden.history.merging import merge_terminal_lines
from cardwarden.ingest.blacklist import get_listing_periods
from cardwarden.ingest.loading import store_transactions
from cardwarden.operators.frames import (
    drop_existing_keys,
    top_row_per_key,
    union_by_name,
)
from cardwarden.schemas import TRANSACTION_FILES, Table
from cardwarden.sources.inbox import Inbox, number_batch_lines
from cardwarden.sources.scratch import materialize
from cardwarden.sources.tables import Tables
from cardwarden.sources.warehouse import Draft, Warehouse
from cardwarden.streaming.sink import StreamJob

NEW_TRANSACTIONS = Table("new_transaction_lines", TRANSACTION_FILES.raw.schema)
BLACKLIST_STATUS = Table(
    "passport_blacklist_status",
    "passport_num string, entry_dt timestamp_ntz, first_day date, last_day date",
)


def load_arrived_files(
    inbox: Inbox, warehouse: Warehouse, files_per_batch: int = 10_000
) -> None:
    """Load each transaction file in the inbox exactly once, then archive it.

    Only files present before the stream started are archived, since only those are guaranteed to
    be committed when it ends. After a crash, the next call loads or archives the remaining files.
    """
    kind = TRANSACTION_FILES

    def write_batch(draft: Draft, batch: DataFrame) -> None:
        store_transactions(draft, number_batch_lines(batch, kind), replacing=[])

    pending_deliveries = inbox.watchable(kind)
    StreamJob("transaction_files", inbox.watch(kind, files_per_batch), write_batch).run(
        warehouse
    )
    inbox.archive(pending_deliveries)


def new_transactions(lines: DataFrame) -> StreamJob:
    """Deduplicate lines by transaction id, dropping ids in the fact table or an earlier batch."""

    def write_batch(draft: Draft, batch: DataFrame) -> None:
        deduplicated_df = materialize(
            top_row_per_key(batch, ["trans_id"], ["file_name", "line_no"])
        )
        draft.append(NEW_TRANSACTIONS, drop_seen_lines(draft, deduplicated_df))

    lines_with_id = lines.withColumn("trans_id", trim_to_null("trans_id")).dropna(
        subset="trans_id"
    )
    return StreamJob(
        "new_transactions", lines_with_id, write_batch, (NEW_TRANSACTIONS,)
    )


def drop_seen_lines(tables: Tables, lines: DataFrame) -> DataFrame:
    """Drop lines whose transaction id is already in the fact table or ``NEW_TRANSACTIONS``.

    ``lines`` must have unique ids. Existing ids are never shuffled, and Parquet predicate pushdown
    skips those outside the input's id range.
    """
    min_id, max_id = lines.agg(F.min("trans_id"), F.max("trans_id")).first()
    existing_dfs = tables.facts(), tables.read(NEW_TRANSACTIONS)
    existing_ids = union_by_name(df.select("trans_id") for df in existing_dfs)
    return drop_existing_keys(
        lines,
        existing_ids.filter(F.col("trans_id").between(min_id, max_id)),
        ["trans_id"],
    )


def terminal_history(lines: DataFrame) -> StreamJob:
    """Merge snapshots into the terminal history. They must arrive complete and in date order."""
    return StreamJob("terminal_history", lines, merge_terminal_lines)


def blacklist_status(lines: DataFrame) -> StreamJob:
    """Upsert one row per blacklisted passport. Files may arrive in any order.

    Spark's state store holds one row per passport and emits those updated by each micro-batch.
    """

    def upsert(draft: Draft, updates_df: DataFrame) -> None:
        combined_df = union_by_name(
            [
                draft.read(BLACKLIST_STATUS),
                updates_df.withColumn("is_newer", F.lit(True)),
            ]
        )
        draft.overwrite(
            BLACKLIST_STATUS,
            top_row_per_key(combined_df, ["passport_num"], ["is_newer"]),
        )

    listing_periods = get_listing_periods(lines)
    return StreamJob(
        "blacklist_status",
        listing_periods,
        upsert,
        (BLACKLIST_STATUS,),
        output_mode="update",
    )
