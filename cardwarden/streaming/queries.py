"""Queries that run the streaming jobs against a folder of exported tables.

Each query replays a table into a sandbox warehouse in several micro-batches, restarting the job
between batches, and returns the job's output table.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwarden.functions.file_names import file_day
from cardwarden.ingest.blacklist import read_blacklist
from cardwarden.ingest.terminals import list_file_days
from cardwarden.operators.frames import collect_distinct_days
from cardwarden.schemas import (
    BLACKLIST_FILES,
    FACT_TRANSACTIONS,
    OPERATIONS,
    TERMINAL_FILES,
    TERMINALS,
    TRANSACTION_FILES,
    FileKind,
)
from cardwarden.sources.inbox import Inbox, trial_inbox
from cardwarden.sources.scratch import scratch_path
from cardwarden.sources.tables import Tables, open_exports
from cardwarden.sources.warehouse import Release, Warehouse, create_sandbox_warehouse
from cardwarden.streaming import alerts, loads, totals
from cardwarden.streaming.replay import (
    NUM_BATCHES,
    JobFactory,
    batch_by_unit,
    batch_by_date,
    batch_round_robin,
    replay,
)


def stream_transaction_files(spark: SparkSession, folder: str) -> DataFrame:
    """Load each incoming transaction file exactly once, then archive it."""
    lines = open_exports(spark, folder).read(TRANSACTION_FILES.raw)
    staged_deliveries = trial_inbox(spark, {TRANSACTION_FILES: lines}).waiting()
    inbox = Inbox(spark, scratch_path(spark, "inbox"))
    warehouse = Warehouse(spark, scratch_path(spark, "warehouse"))
    for batch_index in range(NUM_BATCHES):
        for delivery in staged_deliveries[batch_index::NUM_BATCHES]:
            delivery.move_to(inbox.folder)
        loads.load_arrived_files(inbox, warehouse)
    facts = warehouse.current().read(FACT_TRANSACTIONS)
    return facts.select(
        "file_name", "line_no", file_day().alias("file_day"), *OPERATIONS.columns
    )


def stream_new_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate by transaction id, dropping redelivered lines and ids already loaded."""
    release = _replay_files(
        open_exports(spark, folder), TRANSACTION_FILES, loads.new_transactions
    )
    return release.read(loads.NEW_TRANSACTIONS).select(
        "trans_id", "file_name", "line_no"
    )


def stream_blacklist(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert one row per blacklisted passport as files arrive in any order."""
    release = _replay_files(
        open_exports(spark, folder), BLACKLIST_FILES, loads.blacklist_status
    )
    return release.read(loads.BLACKLIST_STATUS)


def stream_terminal_history(spark: SparkSession, folder: str) -> DataFrame:
    """Merge daily snapshots into the terminal history as they arrive."""
    exports = open_exports(spark, folder)
    lines = exports.read(TERMINAL_FILES.raw)
    batch_col = batch_by_date(file_day(), list_file_days(lines))
    release = replay(
        lines, batch_col, loads.terminal_history, create_sandbox_warehouse(exports)
    )
    return release.read(TERMINALS.history)


def stream_document_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Raise passport and contract alerts as transactions arrive instead of once a day."""
    exports = open_exports(spark, folder)
    job_factory = partial(alerts.document_alerts, blacklist=read_blacklist(exports))
    release = _replay_facts(
        exports, job_factory, ["trans_id", "trans_date", "card_num"]
    )
    return release.read(alerts.DOCUMENT_ALERTS)


def stream_city_hops(spark: SparkSession, folder: str) -> DataFrame:
    """Detect city changes within an hour, including those spanning micro-batches or days."""
    exports = open_exports(spark, folder)
    facts = exports.facts().select("trans_id", "trans_date", "card_num", "terminal")
    day_col = F.to_date("trans_date")
    batch_col = batch_by_date(day_col, collect_distinct_days(facts, day_col))
    return replay(
        facts, batch_col, alerts.city_hops, create_sandbox_warehouse(exports)
    ).read(alerts.CITY_HOPS)


def stream_terminal_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate hourly totals per terminal, updating them with late-arriving rows."""
    release = _replay_facts(
        open_exports(spark, folder), totals.terminal_hours, OPERATIONS.columns
    )
    return totals.read_hourly_totals(release)


def stream_card_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each card's transactions as they arrive."""
    columns = ["trans_date", "card_num", "amt", "oper_result"]
    release = _replay_facts(open_exports(spark, folder), totals.card_sessions, columns)
    return release.read(totals.CARD_SESSIONS)


def _replay_files(exports: Tables, kind: FileKind, job_factory: JobFactory) -> Release:
    batch_col = batch_by_unit(F.col("file_name"))
    return replay(
        exports.read(kind.raw),
        batch_col,
        job_factory,
        create_sandbox_warehouse(exports),
    )


def _replay_facts(
    exports: Tables, job_factory: JobFactory, columns: list[str]
) -> Release:
    return replay(
        exports.facts().select(*columns),
        batch_round_robin(),
        job_factory,
        create_sandbox_warehouse(exports),
    )
