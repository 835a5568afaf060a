"""Run the warehouse's jobs from the command line."""

import logging
import sys
import time
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from cardwarden.catalog import get_all_queries, describe_queries
from cardwarden.fraud import reporting
from cardwarden.history.merging import resync
from cardwarden.ingest.blacklist import read_blacklist
from cardwarden.plans.archiving import archive_old_rows
from cardwarden.plans.bootstrap import bootstrap
from cardwarden.plans.daily import DailyRun, LoadRejectedError, last_loaded_day
from cardwarden.plans.masking import export_masked
from cardwarden.plans.reload import FILE_SOURCED_TABLES, reload_day
from cardwarden.plans.status import table_changes, table_sizes
from cardwarden.schemas import (
    WATERMARKED_TABLES,
    QUARANTINE,
    REP_FRAUD,
    SOURCE_DIMENSIONS,
)
from cardwarden.session import build_session
from cardwarden.sources.database import SourceDatabase, SourceSystem
from cardwarden.sources.delimited import UnreadableFileError
from cardwarden.sources.inbox import Inbox
from cardwarden.sources.tables import open_exports
from cardwarden.sources.warehouse import ConcurrentPublishError, Warehouse
from cardwarden.streaming.loads import load_arrived_files

# Exit code when a load is rejected because of its input files. No data has been modified.
EXIT_REJECTED = 3
# Exit code when a concurrent job modified the same table first.
EXIT_WRITE_CONFLICT = 4


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit code."""
    options = _build_parser().parse_args(argv)
    if options.command is None:
        print(describe_queries())
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("cardwarden").setLevel(logging.INFO)
    try:
        options.command(build_session(options.master), options)
    except (LoadRejectedError, UnreadableFileError) as error:
        print(f"load refused: {error}", file=sys.stderr)
        return EXIT_REJECTED
    except ConcurrentPublishError as conflict:
        print(f"not published: {conflict}; run the command again", file=sys.stderr)
        return EXIT_WRITE_CONFLICT
    return 0


def _bootstrap(spark: SparkSession, options: Namespace) -> None:
    """Create a warehouse from the source system."""
    bootstrap(Warehouse(spark, options.warehouse), _open_source(spark, options))


def _adopt(spark: SparkSession, options: Namespace) -> None:
    """Create a warehouse over the exported tables of an existing one."""
    Warehouse(spark, options.warehouse).adopt(open_exports(spark, options.tables))


def _daily(spark: SparkSession, options: Namespace) -> None:
    """Load one day and write its fraud report."""
    _build_daily_run(spark, options).run(options.day)


def _catch_up(spark: SparkSession, options: Namespace) -> None:
    """Load all pending days in order and write their fraud reports."""
    _build_daily_run(spark, options).catch_up()


def _reload(spark: SparkSession, options: Namespace) -> None:
    """Reprocess a loaded day and all later days using the corrected files in the inbox."""
    inbox = Inbox(spark, options.inbox)
    warehouse = _open_warehouse(spark, options)
    before = warehouse.current()
    after = reload_day(inbox, warehouse, options.day, options.all_days, options.legacy)
    table_changes(before, after, FILE_SOURCED_TABLES).show(truncate=False)


def _report(spark: SparkSession, options: Namespace) -> None:
    """Regenerate the fraud report for the report day."""
    draft = _open_warehouse(spark, options).draft()
    reporting.write_day_report(
        draft, read_blacklist(draft), options.legacy, options.successful_only
    )
    draft.publish()


def _backfill(spark: SparkSession, options: Namespace) -> None:
    """Backfill the detailed fraud report for every loaded day."""
    draft = _open_warehouse(spark, options).draft()
    reporting.backfill_detail_report(draft)
    draft.publish()


def _resync(spark: SparkSession, options: Namespace) -> None:
    """Reconcile the histories with all source rows and merge changes the watermarks missed."""
    draft = _open_warehouse(spark, options).draft()
    source_system = _open_source(spark, options)
    for dimension in SOURCE_DIMENSIONS:
        resync(draft, dimension, source_system.source(dimension), options.run_time)
    draft.publish()


def _watch(spark: SparkSession, options: Namespace) -> None:
    """Load and archive transaction files as they land."""
    inbox = Inbox(spark, options.inbox)
    warehouse = _open_warehouse(spark, options)
    load_arrived_files(inbox, warehouse)
    while options.every:
        time.sleep(options.every)
        load_arrived_files(inbox, warehouse)


def _status(spark: SparkSession, options: Namespace) -> None:
    """Show the current release's tables and watermarks."""
    release = _open_warehouse(spark, options).current()
    print(f"release {release.number}, loaded through {last_loaded_day(release)}")
    table_sizes(release, [*WATERMARKED_TABLES, QUARANTINE, REP_FRAUD]).show(
        truncate=False
    )


def _list_expired(spark: SparkSession, options: Namespace) -> None:
    """List the files and folders referenced only by older releases. Nothing is deleted."""
    for path in _open_warehouse(spark, options).expired_paths(options.keep):
        print(path)


def _archive(spark: SparkSession, options: Namespace) -> None:
    """Move old facts, and the dimension versions only they reference, to the archive tables."""
    archive_old_rows(_open_warehouse(spark, options), options.days_kept)


def _export_masked(spark: SparkSession, options: Namespace) -> None:
    """Export a copy with people, cards and accounts masked, preserving referential integrity."""
    secret = options.secret_file.read_text().strip()
    export_masked(_open_warehouse(spark, options).current(), options.target, secret)


def _sql(spark: SparkSession, options: Namespace) -> None:
    """Run a SQL query with the current release's tables registered as views."""
    _open_warehouse(spark, options).current().register_views()
    _output_result(spark.sql(options.statement), options)


def _query(spark: SparkSession, options: Namespace) -> None:
    """Run a built-in query and show its first rows or write the full result."""
    _output_result(get_all_queries()[options.name](spark, options.tables), options)


def _output_result(result: DataFrame, options: Namespace) -> None:
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=False)


def _open_warehouse(spark: SparkSession, options: Namespace) -> Warehouse:
    warehouse = Warehouse(spark, options.warehouse)
    if not warehouse.exists():
        raise LoadRejectedError(
            f"{options.warehouse} is not a warehouse; bootstrap or adopt one first"
        )
    return warehouse


def _build_daily_run(spark: SparkSession, options: Namespace) -> DailyRun:
    inbox = Inbox(spark, options.inbox)
    warehouse = _open_warehouse(spark, options)
    flags = options.all_days, options.close_by_day, options.legacy
    return DailyRun(
        inbox, _open_source(spark, options), warehouse, options.run_time, *flags
    )


def _open_source(spark: SparkSession, options: Namespace) -> SourceSystem:
    if not options.source.startswith("jdbc:"):
        return open_exports(spark, options.source)
    lines = (
        options.jdbc_properties.read_text().splitlines()
        if options.jdbc_properties
        else []
    )
    properties = dict(line.split("=", 1) for line in lines if "=" in line)
    return SourceDatabase(
        spark, options.source, options.schema, properties, options.connections
    )


def _build_parser() -> ArgumentParser:
    arg_specs = {
        "name": {
            "choices": get_all_queries(),
            "metavar": "QUERY",
            "help": "see the queries command",
        },
        "statement": {"metavar": "SQL", "help": "a Spark SQL query"},
        "--warehouse": {"required": True, "help": "the warehouse's folder"},
        "--inbox": {"required": True, "help": "the folder that files are delivered to"},
        "--tables": {"required": True, "help": "a folder of <table>.parquet exports"},
        "--source": {
            "required": True,
            "help": "a JDBC URL, or a folder of exported source tables",
        },
        "--schema": {"help": "the database schema of the source tables"},
        "--jdbc-properties": {
            "type": Path,
            "help": "a file of name=value lines with the login",
        },
        "--connections": {
            "type": int,
            "default": 8,
            "help": "parallel reads per source table",
        },
        "--day": {
            "required": True,
            "type": date.fromisoformat,
            "help": "file day, YYYY-MM-DD",
        },
        "--run-time": {
            "required": True,
            "type": datetime.fromisoformat,
            "help": "the time at which deletions are dated, YYYY-MM-DDTHH:MM:SS",
        },
        "--all-days": {
            "action": "store_true",
            "help": "also redo earlier reports for late lines",
        },
        "--keep": {
            "required": True,
            "type": int,
            "help": "how many of the newest releases stay",
        },
        "--legacy": {"action": "store_true", "help": "report by the legacy rules"},
        "--successful-only": {
            "action": "store_true",
            "help": "legacy rule 3 skips refused starts",
        },
        "--close-by-day": {
            "action": "store_true",
            "help": "end versions before the change's day",
        },
        "--days-kept": {
            "required": True,
            "type": int,
            "help": "live days, up to the report day",
        },
        "--target": {"required": True, "help": "a new folder for the masked tables"},
        "--secret-file": {
            "required": True,
            "type": Path,
            "help": "a file with the masking secret",
        },
        "--every": {"type": float, "help": "keep looking, this many seconds apart"},
        "--output": {"help": "a new folder for the result as Parquet"},
    }
    source_args = ["--source", "--schema", "--jdbc-properties", "--connections"]
    run_args = [
        "--warehouse",
        "--inbox",
        "--run-time",
        "--all-days",
        "--close-by-day",
        "--legacy",
    ]
    commands = {
        "bootstrap": (_bootstrap, ["--warehouse", *source_args]),
        "adopt": (_adopt, ["--warehouse", "--tables"]),
        "daily": (_daily, ["--day", *run_args, *source_args]),
        "catch-up": (_catch_up, [*run_args, *source_args]),
        "reload": (
            _reload,
            ["--warehouse", "--inbox", "--day", "--all-days", "--legacy"],
        ),
        "resync": (_resync, ["--warehouse", "--run-time", *source_args]),
        "report": (_report, ["--warehouse", "--legacy", "--successful-only"]),
        "backfill": (_backfill, ["--warehouse"]),
        "watch": (_watch, ["--warehouse", "--inbox", "--every"]),
        "status": (_status, ["--warehouse"]),
        "expired": (_list_expired, ["--warehouse", "--keep"]),
        "archive": (_archive, ["--warehouse", "--days-kept"]),
        "export-masked": (_export_masked, ["--warehouse", "--target", "--secret-file"]),
        "sql": (_sql, ["statement", "--warehouse", "--output"]),
        "query": (_query, ["name", "--tables", "--output"]),
    }
    parser = ArgumentParser(prog="cardwarden", description=__doc__)
    parser.add_argument(
        "--master", help="where Spark runs, unless spark-submit says so"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    subparsers.add_parser("queries", help="List the ready-made queries.").set_defaults(
        command=None
    )
    for name, (command, arg_names) in commands.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for arg_name in arg_names:
            subparser.add_argument(arg_name, **arg_specs[arg_name])
    return parser
