"""End-to-end jobs that run in a sandbox built from a folder of exported tables.

Each job creates a sandbox warehouse on top of the exports, lands their pending rows as files and
runs the production code. The export folder is never modified.
"""

import logging
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from dataclasses import replace
from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from cardwarden.fraud.reporting import write_day_report
from cardwarden.functions.file_names import file_day
from cardwarden.functions.times import calendar_day, timestamp_literal
from cardwarden.functions.versions import PERIOD_COLUMNS
from cardwarden.history.queries import SAMPLE_RUN_TIME
from cardwarden.ingest.blacklist import read_blacklist, get_first_listings
from cardwarden.operators.frames import union_by_name
from cardwarden.operators.skew import salted_join
from cardwarden.plans.archiving import ARCHIVE_TABLES, archive_old_rows
from cardwarden.plans.bootstrap import bootstrap
from cardwarden.plans.daily import (
    DailyRun,
    LoadRejectedError,
    RunStep,
    group_deliveries_by_day,
    last_loaded_day,
)
from cardwarden.plans.reload import FILE_SOURCED_TABLES, reload_day
from cardwarden.plans.status import table_changes, table_sizes
from cardwarden.schemas import (
    ACCOUNTS,
    BLACKLIST_FILES,
    CARDS,
    CLIENTS,
    FACT_BLACKLIST,
    FILE_KINDS,
    HISTORY_TABLES,
    WATERMARKED_TABLES,
    REP_FRAUD,
    SOURCE_DIMENSIONS,
    TERMINALS,
    Dimension,
)
from cardwarden.session import run_concurrently
from cardwarden.sources.inbox import trial_inbox
from cardwarden.sources.scratch import scratch_path
from cardwarden.sources.tables import Histories, Tables, open_exports
from cardwarden.sources.warehouse import (
    Warehouse,
    open_tables,
    create_sandbox_warehouse,
)

log = logging.getLogger(__name__)

ROWS_PER_DAY_SQL = """
SELECT tablename, to_date(dated) AS row_day, count(*) AS row_count
FROM (
    SELECT 'dim_clients_hist' AS tablename, effective_from AS dated FROM dim_clients_hist
    UNION ALL SELECT 'dim_accounts_hist', effective_from FROM dim_accounts_hist
    UNION ALL SELECT 'dim_cards_hist', effective_from FROM dim_cards_hist
    UNION ALL SELECT 'dim_terminals_hist', effective_from FROM dim_terminals_hist
    UNION ALL SELECT 'fact_transactions', trans_date FROM fact_transactions
    UNION ALL SELECT 'fact_passport_blacklist', entry_dt FROM fact_passport_blacklist
    UNION ALL SELECT 'rep_fraud', report_dt FROM rep_fraud
    UNION ALL SELECT 'meta_loading', last_update FROM meta_loading
)
GROUP BY ALL
"""

_MASKED_COLUMNS = ("last_name", "phone", "date_of_birth")


class _SimulatedCrash(Exception):
    """Raised to simulate a crash during a run."""


def daily_load(
    spark: SparkSession, folder: str, run_time: datetime = SAMPLE_RUN_TIME
) -> DataFrame:
    """Load the next day and return row counts, rows added and the watermark for each table."""
    job, day = _create_next_day_sandbox_run(open_exports(spark, folder), run_time)
    before_df = table_sizes(job.warehouse.current(), WATERMARKED_TABLES)
    with _log_rejected_load():
        job.load(day)
    after_df = table_sizes(job.warehouse.current(), WATERMARKED_TABLES)
    sizes_df = after_df.join(
        before_df.select("tablename", F.col("row_count").alias("before")), "tablename"
    )
    return sizes_df.withColumn(
        "added_rows", F.col("row_count") - F.col("before")
    ).select(
        "tablename",
        "row_count",
        "added_rows",
        "open_rows",
        "open_deleted_rows",
        "last_update",
    )


def daily_run(
    spark: SparkSession, folder: str, run_time: datetime = SAMPLE_RUN_TIME
) -> DataFrame:
    """Load the next day and return its fraud report, which is empty if the load is rejected."""
    job, day = _create_next_day_sandbox_run(open_exports(spark, folder), run_time)
    with _log_rejected_load():
        job.run(day)
    return job.warehouse.current().read(REP_FRAUD)


def daily_run_all_days(
    spark: SparkSession, folder: str, run_time: datetime = SAMPLE_RUN_TIME
) -> DataFrame:
    """Load the next day and report on all affected days, including those with late transactions."""
    job, day = _create_next_day_sandbox_run(open_exports(spark, folder), run_time)
    with _log_rejected_load():
        replace(job, all_days=True).run(day)
    return job.warehouse.current().read(REP_FRAUD)


def daily_run_restart(
    spark: SparkSession, folder: str, run_time: datetime = SAMPLE_RUN_TIME
) -> DataFrame:
    """Simulate crash recovery and return the published table stats after each of four attempts.

    The first attempt crashes before publishing, the second crashes before reporting, the third
    succeeds and the fourth reruns the completed day.
    """
    job, day = _create_next_day_sandbox_run(open_exports(spark, folder), run_time)
    attempt_dfs = []
    for attempt, fatal_step in enumerate(
        [RunStep.WRITTEN, RunStep.PUBLISHED, None, None], start=1
    ):
        with suppress(_SimulatedCrash), _log_rejected_load():
            replace(job, on_step=partial(_crash_at_step, fatal_step)).run(day)
        sizes_df = table_sizes(
            job.warehouse.current(), [*WATERMARKED_TABLES, REP_FRAUD]
        )
        attempt_dfs.append(sizes_df.withColumn("attempt", F.lit(attempt)))
    return union_by_name(attempt_dfs).select(
        "attempt", "tablename", "row_count", "last_update"
    )


def catch_up_run(
    spark: SparkSession, folder: str, run_time: datetime = SAMPLE_RUN_TIME
) -> DataFrame:
    """Backfill all pending days in date order and return their reports."""
    return (
        create_sandbox_run(open_exports(spark, folder), run_time)
        .catch_up()
        .read(REP_FRAUD)
    )


def reload_past_day(
    spark: SparkSession, folder: str, run_time: datetime = SAMPLE_RUN_TIME
) -> DataFrame:
    """Load all pending days, reload those with corrected files and return the changes per table."""
    exports = open_exports(spark, folder)
    job = create_sandbox_run(exports, run_time)
    baseline_day = last_loaded_day(job.warehouse.current())
    before = job.catch_up()
    landing_jobs = (
        partial(job.inbox.land, kind, exports.read(kind.corrected))
        for kind in FILE_KINDS
    )
    run_concurrently(spark, *landing_jobs)
    days = [
        day
        for day in group_deliveries_by_day(job.inbox.waiting())
        if baseline_day < day <= last_loaded_day(before)
    ]
    after = reload_day(job.inbox, job.warehouse, days[0]) if days else before
    return table_changes(before, after, FILE_SOURCED_TABLES)


def query_warehouse_by_name(
    spark: SparkSession, folder: str, run_time: datetime = SAMPLE_RUN_TIME
) -> DataFrame:
    """Count each table's rows per day in SQL, excluding superseded and unpublished writes.

    Runs the next day, republishes its report, then crashes the following day's load before it is
    published. A separate session querying tables by name must see only the completed run's output.
    """
    job, day = _create_next_day_sandbox_run(
        open_exports(spark, folder), run_time, days=2
    )
    with _log_rejected_load():
        draft = job.run(day).draft()
        write_day_report(draft, read_blacklist(draft))
        draft.publish()
    with suppress(_SimulatedCrash), _log_rejected_load():
        replace(job, on_step=partial(_crash_at_step, RunStep.WRITTEN)).load(
            day + timedelta(days=1)
        )

    analyst_session = spark.newSession()
    open_tables(analyst_session, job.warehouse.root.path).register_views()
    return analyst_session.sql(ROWS_PER_DAY_SQL)


def archive_old_data(
    spark: SparkSession, folder: str, retention_days: int = 14
) -> DataFrame:
    """Archive old facts and versions only they reference; count live and archived rows per day."""
    release = archive_old_rows(
        create_sandbox_warehouse(open_exports(spark, folder)), retention_days
    )
    combined_df = union_by_name(
        release.read(stored_table).select(
            F.lit(table.name).alias("tablename"),
            F.lit(store).alias("store"),
            F.to_date(
                "effective_to" if table in HISTORY_TABLES else "trans_date"
            ).alias("row_day"),
        )
        for table, archive_table in ARCHIVE_TABLES.items()
        for store, stored_table in {"live": table, "archive": archive_table}.items()
    )
    return combined_df.groupBy(combined_df.columns).agg(F.count("*").alias("row_count"))


def create_sandbox_run(
    exports: Tables, run_time: datetime, through: date = date.max
) -> DailyRun:
    """Create a daily run over the exports, with pending files up to ``through`` in its inbox.

    Exports do not include the blacklist table, so it is rebuilt from previously loaded files.
    """
    watermark_day = calendar_day(exports.mark(TERMINALS.history))
    is_pending = (file_day() > watermark_day) & (file_day() <= calendar_day(through))
    warehouse = create_sandbox_warehouse(exports)

    def restore_blacklist() -> None:
        draft = warehouse.draft()
        loaded_df = exports.read(BLACKLIST_FILES.raw).filter(
            file_day() <= watermark_day
        )
        draft.overwrite(FACT_BLACKLIST, get_first_listings(loaded_df))
        draft.publish()

    pending_by_kind = {
        kind: exports.read(kind.raw).filter(is_pending) for kind in FILE_KINDS
    }
    create_inbox = partial(trial_inbox, exports.spark, pending_by_kind)
    inbox, _ = run_concurrently(exports.spark, create_inbox, restore_blacklist)
    return DailyRun(inbox, exports, warehouse, run_time)


def _create_next_day_sandbox_run(
    exports: Tables, run_time: datetime, days: int = 1
) -> tuple[DailyRun, date]:
    watermark_day = exports.mark(TERMINALS.history).date()
    return create_sandbox_run(
        exports, run_time, through=watermark_day + timedelta(days)
    ), watermark_day + timedelta(1)


def _crash_at_step(fatal_step: RunStep | None, step: RunStep) -> None:
    if step == fatal_step:
        raise _SimulatedCrash(step)


@contextmanager
def _log_rejected_load() -> Iterator[None]:
    try:
        yield
    except LoadRejectedError as error:
        log.warning("load refused: %s", error)
