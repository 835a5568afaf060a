"""Archive old facts and the dimension versions that only they reference."""

from dataclasses import replace
from functools import partial

from pyspark.sql import functions as F

from cardwarden.functions.times import timestamp_literal, shift_day
from cardwarden.functions.versions import period_end_exclusive
from cardwarden.schemas import FACT_TRANSACTIONS, HISTORY_TABLES, Table
from cardwarden.session import run_concurrently
from cardwarden.sources.warehouse import Release, Warehouse

# Maps each live table to its archive table.
ARCHIVE_TABLES = {
    table: replace(table, name=f"archive_{table.name}")
    for table in (FACT_TRANSACTIONS, *HISTORY_TABLES)
}


def archive_old_rows(warehouse: Warehouse, days_kept: int) -> Release:
    """Retain the last ``days_kept`` days, including the report day, and archive older rows.

    Facts with a null timestamp are retained. A version is archived only if it ended before the
    cutoff, so the three rules produce the same alerts for the retained days. The legacy rules scan
    the full history and don't. Archive and live tables are published together; reruns are no-ops.
    """
    if days_kept < 1:
        raise ValueError("the report day must be kept")
    release = warehouse.current()
    cutoff = timestamp_literal(shift_day(release.report_day, 1 - days_kept))
    is_expired = dict.fromkeys(HISTORY_TABLES, period_end_exclusive() <= cutoff)
    is_expired[FACT_TRANSACTIONS] = F.col("trans_date") < cutoff

    draft = release.draft()
    draft.create(*ARCHIVE_TABLES.values())

    def archive_table(table: Table) -> None:
        extracted_df = draft.take_out(table, lambda df: df.filter(is_expired[table]))
        draft.append(ARCHIVE_TABLES[table], extracted_df.filter(is_expired[table]))
        draft.append(table, extracted_df.filter(~is_expired[table].eqNullSafe(True)))

    run_concurrently(
        draft.spark, *(partial(archive_table, table) for table in ARCHIVE_TABLES)
    )
    return (
        release
        if draft.locations == release.locations
        else draft.publish(job="archive")
    )
