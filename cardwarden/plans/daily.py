"""Daily pipeline that loads files and source tables into the warehouse and reports on fraud.

Each day publishes two releases: one for the load and one for the report. Pending work is derived
only from the current release, so a run can be safely restarted after a failure at any point.
"""

import logging
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from datetime import date, datetime
from enum import StrEnum
from functools import partial

from cardwarden.fraud.owners import store_owners
from cardwarden.fraud.reporting import write_day_report, write_touched_days
from cardwarden.history.merging import merge_source, merge_terminal_files
from cardwarden.ingest.blacklist import read_blacklist
from cardwarden.ingest.loading import load_blacklist_files, load_transaction_files
from cardwarden.schemas import (
    BLACKLIST_FILES,
    FACT_TRANSACTIONS,
    FILE_KINDS,
    SOURCE_DIMENSIONS,
    TERMINAL_FILES,
    TERMINALS,
    TRANSACTION_FILES,
    Dimension,
)
from cardwarden.session import run_concurrently
from cardwarden.sources.database import SourceSystem
from cardwarden.sources.inbox import Delivery, Inbox, filter_by_kind
from cardwarden.sources.scratch import short_lived_scratch
from cardwarden.sources.warehouse import Draft, Release, Warehouse

log = logging.getLogger(__name__)

# Keys for the run state stored in each release's notes.
LOADED_DAY_KEY = "loaded_day"
LOADED_FILES_KEY = "loaded_files"
REPORT_DUE_KEY = "report_due"

# Job name recorded as the origin of releases published by the daily run.
DAILY_JOB = "daily"

_LOADERS = {
    TRANSACTION_FILES: load_transaction_files,
    TERMINAL_FILES: merge_terminal_files,
    BLACKLIST_FILES: load_blacklist_files,
}


class LoadRejectedError(RuntimeError):
    """Raised when a load fails its preconditions. No data is loaded and no files are moved."""


class RunStep(StrEnum):
    """Progress events passed to a run's ``on_step`` callback."""

    WRITTEN = "load written"
    PUBLISHED = "load published"
    REPORTED = "report published"


@dataclass(frozen=True)
class DailyRun:
    """Daily load and report job. Deletions are timestamped with ``run_time``, not the system clock.

    With ``all_days``, each load regenerates the report for every day its transactions affect, not
    just the latest. For parallel runs with the legacy system, ``close_by_day`` closes client,
    account and card versions the same way it did, and ``legacy_report`` applies its fraud rules.
    """

    inbox: Inbox
    system: SourceSystem
    warehouse: Warehouse
    run_time: datetime
    all_days: bool = False
    close_by_day: bool = False
    legacy_report: bool = False
    on_step: Callable[[RunStep], None] = log.info

    def __post_init__(self):
        if self.all_days and self.legacy_report:
            raise ValueError("the legacy rules report on the newest day only")

    def run(self, day: date) -> Release:
        """Load a day and publish its report. Rerunning a completed day is a no-op."""
        self.report()
        self.load(day)
        return self.report()

    def load(self, day: date) -> Release:
        """Load a day's three files and the source changes, and publish them atomically."""
        release = self._archive_loaded(self.warehouse.current())
        if day <= last_loaded_day(release):
            return release
        pending_by_day = self._waiting(release)
        if skipped_days := [
            str(pending_day) for pending_day in pending_by_day if pending_day < day
        ]:
            raise LoadRejectedError(
                f"files of {', '.join(skipped_days)} must be loaded before {day}"
            )
        files = pending_by_day.get(day, [])
        require_one_file_per_kind(day, files)
        draft = release.draft()
        write_tables(
            draft, *build_file_load_jobs(draft, files), *self._source_merges(draft)
        )
        return self._publish_load(draft, day, files)

    def report(self) -> Release:
        """Publish the report for the last load if it is still pending."""
        release = self.warehouse.current()
        if not release.notes.get(REPORT_DUE_KEY):
            return release
        draft = release.draft()
        report_on_load(draft, self.all_days, self.legacy_report)
        release = draft.publish(job=DAILY_JOB)
        self.on_step(RunStep.REPORTED)
        return release

    def catch_up(self) -> Release:
        """Backfill all pending days in order, producing each day's regular report.

        Intended for outage recovery, so file counts are not validated: multiple files of one kind
        are loaded together, and missing kinds are skipped. The source system only exposes its
        current state, so it is merged once up front. Each day's load is written concurrently with
        the previous day's report and published after that report.
        """
        draft = self._archive_loaded(self.report()).draft()
        write_tables(draft, *self._source_merges(draft))
        release = draft.publish(job=DAILY_JOB)
        for day, files in self._waiting(release).items():
            draft = release.draft()
            prep_jobs = build_report_prep_jobs(draft, self.all_days, self.legacy_report)
            load = partial(
                write_tables, draft, *build_file_load_jobs(draft, files), *prep_jobs
            )
            report_release, _ = run_concurrently(draft.spark, self.report, load)
            draft.rebase(report_release)
            release = self._publish_load(draft, day, files)
        return self.report()

    def _waiting(self, release: Release) -> dict[date, list[Delivery]]:
        files_by_day = group_deliveries_by_day(self.inbox.waiting())
        return {
            day: files
            for day, files in files_by_day.items()
            if day > last_loaded_day(release)
        }

    def _source_merges(self, draft: Draft) -> list[Callable[[], None]]:
        def merge_dimension(dimension: Dimension) -> None:
            source = self.system.source(dimension)
            merge_source(draft, dimension, source, self.run_time, self.close_by_day)

        return [partial(merge_dimension, dimension) for dimension in SOURCE_DIMENSIONS]

    def _publish_load(
        self, draft: Draft, day: date, files: Sequence[Delivery]
    ) -> Release:
        self.on_step(RunStep.WRITTEN)
        if draft.report_day > day:
            log.warning(
                "a misdated operation has moved the report day on to %s",
                draft.report_day,
            )
        file_names = [file.entry.name for file in files]
        draft.notes |= {
            LOADED_DAY_KEY: str(day),
            LOADED_FILES_KEY: file_names,
            REPORT_DUE_KEY: str(day),
        }
        release = draft.publish(job=DAILY_JOB)
        self.on_step(RunStep.PUBLISHED)
        return self._archive_loaded(release)

    def _archive_loaded(self, release: Release) -> Release:
        """Archive only the inbox files whose rows have been published in the release."""
        loaded_names = release.notes.get(LOADED_FILES_KEY, [])
        self.inbox.archive(
            file for file in self.inbox.waiting() if file.entry.name in loaded_names
        )
        return release


def last_loaded_day(release: Release) -> date:
    """Return the last loaded day. The terminal watermark alone misses days without a snapshot."""
    recorded_day = date.fromisoformat(release.notes.get(LOADED_DAY_KEY, str(date.min)))
    return max(recorded_day, release.mark(TERMINALS.history).date())


def group_deliveries_by_day(
    deliveries: Iterable[Delivery],
) -> dict[date, list[Delivery]]:
    """Group deliveries by day in date order, skipping those without a date."""
    deliveries_by_day = {}
    for delivery in sorted(
        (file for file in deliveries if file.day), key=lambda file: file.day
    ):
        deliveries_by_day.setdefault(delivery.day, []).append(delivery)
    return deliveries_by_day


def require_one_file_per_kind(day: date, files: Sequence[Delivery]) -> None:
    """Raise ``LoadRejectedError`` listing any kinds that do not have exactly one file."""
    counts = {kind.name: len(filter_by_kind(kind, files)) for kind in FILE_KINDS}
    if errors := [
        f"{count} {name} files" for name, count in counts.items() if count != 1
    ]:
        raise LoadRejectedError(
            f"{day} needs one file of each kind but has {' and '.join(errors)}"
        )


def build_file_load_jobs(
    draft: Draft, files: Sequence[Delivery]
) -> list[Callable[[], None]]:
    """Build one load job per file kind present. The jobs write to different tables."""
    return [
        partial(loader, draft, files)
        for kind, loader in _LOADERS.items()
        if filter_by_kind(kind, files)
    ]


def build_report_prep_jobs(
    draft: Draft, all_days: bool, legacy: bool
) -> list[Callable[[], None]]:
    """Build jobs that precompute data shared by all later reports. Rerunning them is a no-op."""
    if legacy:
        return []
    return [
        partial(store_owners, draft, date.min if all_days else draft.report_day),
        partial(draft.note_export_days, FACT_TRANSACTIONS),
    ]


def write_tables(draft: Draft, *jobs: Callable[[], None]) -> None:
    """Run the draft's write jobs concurrently, then clean up their scratch tables."""
    with short_lived_scratch(draft.spark):
        run_concurrently(draft.spark, *jobs)


def report_on_load(draft: Draft, all_days: bool, legacy: bool) -> None:
    """Write the report for the last load and clear the pending report marker."""
    write_report = (
        write_touched_days if all_days else partial(write_day_report, legacy=legacy)
    )
    write_tables(draft, lambda: write_report(draft, read_blacklist(draft)))
    draft.notes[REPORT_DUE_KEY] = None
