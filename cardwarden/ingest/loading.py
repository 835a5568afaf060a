"""Load steps that write delivered files to a warehouse draft."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from cardwarden.functions.file_names import label_of_name
from cardwarden.ingest import marks
from cardwarden.ingest.blacklist import get_first_listings
from cardwarden.ingest.transactions import (
    get_accepted_lines,
    validate_lines,
    merge_by_id,
    get_rejected_lines,
    reject_facts_without_id,
)
from cardwarden.operators.frames import (
    drop_existing_keys,
    prefilter_by_keys,
    union_by_name,
)
from cardwarden.operators.skew import salted_join
from cardwarden.schemas import (
    BLACKLIST_FILES,
    FACT_BLACKLIST,
    FACT_TRANSACTIONS,
    QUARANTINE,
    TRANSACTION_FILES,
    FileKind,
)
from cardwarden.session import run_concurrently
from cardwarden.sources.inbox import Delivery, filter_by_kind, read_lines
from cardwarden.sources.scratch import materialize
from cardwarden.sources.warehouse import Draft

# Metadata key for the fact table version that is known to have one row per id.
_MERGED_FACTS_KEY = "facts merged by id"


def stage_files(
    draft: Draft, kind: FileKind, deliveries: Iterable[Delivery]
) -> DataFrame:
    """Overwrite a file kind's staging table with its delivered lines, and return them.

    The text is parsed once; every later step reads only the columns it needs.
    """
    draft.overwrite(kind.staging, read_lines(draft.spark, kind, deliveries))
    return draft.read(kind.staging)


def stage_transactions(draft: Draft, lines: DataFrame) -> DataFrame:
    """Overwrite the staged transaction lines, and return them. Values are parsed once, here."""
    draft.overwrite(TRANSACTION_FILES.staging, validate_lines(lines))
    return draft.read(TRANSACTION_FILES.staging)


def load_transaction_files(draft: Draft, deliveries: Iterable[Delivery]) -> None:
    """Append transaction files to the fact table. Reloading a file replaces its rows."""
    files = filter_by_kind(TRANSACTION_FILES, deliveries)
    lines = read_lines(draft.spark, TRANSACTION_FILES, files)
    store_transactions(
        draft, lines, replacing=[label_of_name(file.name) for file in files]
    )


def store_transactions(draft: Draft, lines: DataFrame, replacing: list[str]) -> None:
    """Stage lines, load the valid ones as facts, quarantine the rest, and advance the watermark.

    Existing partitions for the delivery labels in ``replacing`` are dropped.
    """
    lines = stage_transactions(draft, lines)
    run_concurrently(
        draft.spark,
        lambda: draft.replace_partitions(
            FACT_TRANSACTIONS, get_accepted_lines(lines), replacing
        ),
        lambda: draft.replace_partitions(
            QUARANTINE, get_rejected_lines(lines), replacing
        ),
        lambda: draft.advance_mark(FACT_TRANSACTIONS, marks.transaction_mark(lines)),
    )


def upsert_transaction_lines(draft: Draft, lines: DataFrame) -> None:
    """Upsert lines, keeping one fact per id. Invalid lines and rows without an id are quarantined.

    The first upsert rewrites the whole fact table. As long as only upserts follow, each rewrites
    just the delivery partitions that contain one of its ids. Rows previously quarantined from the
    same files are replaced, so reruns are idempotent.
    """
    lines = stage_transactions(draft, lines)
    accepted = get_accepted_lines(lines)
    is_deduplicated = draft.notes.get(_MERGED_FACTS_KEY) == draft.version_of(
        FACT_TRANSACTIONS
    )

    def filter_affected_facts(facts: DataFrame) -> DataFrame:
        if not is_deduplicated:
            return facts
        incoming_ids = accepted.select("trans_id").distinct()
        return prefilter_by_keys(facts, incoming_ids, ["trans_id"]).join(
            incoming_ids, "trans_id", "left_semi"
        )

    existing_facts = draft.take_out(FACT_TRANSACTIONS, filter_affected_facts)
    file_names = materialize(lines.select("file_name").distinct())
    existing_rejects = union_by_name(
        [draft.read(QUARANTINE), reject_facts_without_id(existing_facts)]
    )
    retained_rejects = salted_join(
        existing_rejects, file_names, ["file_name"], "left_anti"
    )
    all_rejects = union_by_name(
        [retained_rejects, get_rejected_lines(lines), reject_facts_without_id(accepted)]
    )
    run_concurrently(
        draft.spark,
        lambda: draft.append(FACT_TRANSACTIONS, merge_by_id(existing_facts, accepted)),
        lambda: draft.overwrite(QUARANTINE, all_rejects),
        lambda: draft.advance_mark(FACT_TRANSACTIONS, marks.transaction_mark(lines)),
    )
    draft.notes[_MERGED_FACTS_KEY] = draft.version_of(FACT_TRANSACTIONS)


def load_blacklist_files(draft: Draft, deliveries: Iterable[Delivery]) -> None:
    """Load blacklist files idempotently."""
    store_blacklist(draft, stage_files(draft, BLACKLIST_FILES, deliveries))


def store_blacklist(draft: Draft, lines: DataFrame) -> None:
    """Append new passports to the blacklist. Existing entries are never updated or deleted."""
    new_entries = drop_existing_keys(
        get_first_listings(lines), draft.read(FACT_BLACKLIST), ["passport_num"]
    )
    draft.append(FACT_BLACKLIST, new_entries)
    draft.advance_mark(FACT_BLACKLIST, marks.blacklist_mark(draft.read(FACT_BLACKLIST)))
