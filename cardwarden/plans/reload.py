"""Reprocess a previously loaded day using corrected files."""

from collections.abc import Sequence
from datetime import date
from functools import partial
from itertools import pairwise

from cardwarden.plans import daily
from cardwarden.plans.daily import LoadRejectedError
from cardwarden.schemas import (
    FACT_BLACKLIST,
    FACT_TRANSACTIONS,
    QUARANTINE,
    REP_FRAUD,
    TERMINALS,
)
from cardwarden.session import run_concurrently
from cardwarden.sources.files import Folder
from cardwarden.sources.inbox import Delivery, Inbox
from cardwarden.sources.warehouse import Draft, Release, Warehouse

# Tables derived from delivered files. The other history tables come from the source system.
FILE_SOURCED_TABLES = (
    FACT_TRANSACTIONS,
    QUARANTINE,
    FACT_BLACKLIST,
    TERMINALS.history,
    REP_FRAUD,
)


def reload_day(
    inbox: Inbox,
    warehouse: Warehouse,
    day: date,
    all_days: bool = False,
    legacy: bool = False,
) -> Release:
    """Reprocess ``day`` and all later loaded days using the corrected files in the inbox.

    Corrected files replace all files with the same day and kind. Pending corrections for later
    loaded days are applied too; all other files are read from the archive. Facts, terminal
    versions, watermarks and reports end up as if the corrected files had been loaded originally.
    The result is published atomically, and replaced files are kept under ``archive/replaced``.
    ``all_days`` and ``legacy`` select the report mode, as in the daily run.
    """
    current_release = warehouse.current()
    pending_by_day = daily.group_deliveries_by_day(inbox.waiting())
    last_day = daily.last_loaded_day(current_release)
    if day not in pending_by_day:
        raise LoadRejectedError(f"the inbox has no corrected file for {day}")
    if day > last_day:
        raise LoadRejectedError(f"{day} has not been loaded yet")

    corrected = [
        file
        for d in pending_by_day
        if day <= d <= last_day
        for file in pending_by_day[d]
    ]
    corrected_keys = {(file.day, file.kind) for file in corrected}
    archived = inbox.archived()
    replaced = [file for file in archived if (file.day, file.kind) in corrected_keys]
    files_by_day = daily.group_deliveries_by_day(
        [*corrected, *(file for file in archived if file not in replaced)]
    )

    base_release = _last_release_before(warehouse, day)
    draft = current_release.draft()
    for table in FILE_SOURCED_TABLES:
        draft.restore(table, base_release)
    daily_batches = [
        files_by_day[d]
        for d in files_by_day
        if daily.last_loaded_day(base_release) < d <= last_day
    ]
    _reprocess_days(draft, daily_batches, all_days, legacy)
    release = draft.publish(job=daily.DAILY_JOB, reloaded_day=str(day))

    replaced_folder = Folder(
        inbox.spark, inbox.archive_folder / f"replaced/{release.number}"
    )
    for file in replaced:
        file.move_to(replaced_folder)
    inbox.archive(corrected)
    return release


def _reprocess_days(
    draft: Draft,
    daily_batches: Sequence[Sequence[Delivery]],
    all_days: bool,
    legacy: bool,
) -> None:
    """Load each day's files and write its report, in order.

    Each report runs concurrently with the next day's load, in a fork isolated from that load.
    """
    for index, files in enumerate(daily_batches):
        prep_jobs = daily.build_report_prep_jobs(draft, all_days, legacy)
        load = partial(
            daily.write_tables,
            draft,
            *daily.build_file_load_jobs(draft, files),
            *prep_jobs,
        )
        if index == 0:
            load()
            continue
        report_draft = draft.fork()
        run_concurrently(
            draft.spark,
            partial(daily.report_on_load, report_draft, all_days, legacy),
            load,
        )
        draft.restore(REP_FRAUD, report_draft)
    daily.report_on_load(draft, all_days, legacy)


def _last_release_before(warehouse: Warehouse, day: date) -> Release:
    """Return the latest release from which the archive can be replayed without data loss.

    It must predate both ``day`` and any day corrected since, because releases older than a reload
    still contain the uncorrected data. Reports are regenerated regardless of which job wrote them.
    """
    loaded_tables = [table for table in FILE_SOURCED_TABLES if table != REP_FRAUD]
    for newer, older in pairwise(warehouse.releases()):
        changed_tables = [
            table.name
            for table in loaded_tables
            if newer.location(table) != older.location(table)
        ]
        if changed_tables and newer.origin.get("job") != daily.DAILY_JOB:
            raise LoadRejectedError(
                f"release {newer.number} changed {', '.join(changed_tables)} outside the daily run, "
                "which the archive can't reproduce"
            )
        if reloaded_day := newer.origin.get("reloaded_day"):
            day = min(day, date.fromisoformat(reloaded_day))
        if daily.last_loaded_day(older) < day:
            return older
    raise LoadRejectedError(f"no release is older than {day}")
