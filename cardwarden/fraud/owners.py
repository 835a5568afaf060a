"""Card ownership periods, materialized once and reused across daily reports.

Daily files update facts, terminals and the blacklist, but not cards, accounts or clients. Joining
those three histories dominates the cost of a report, so a multi-day run does it only once.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from cardwarden.fraud.rules import build_person_periods, with_blacklist_flag
from cardwarden.functions.times import shift_day
from cardwarden.functions.versions import overlaps_days
from cardwarden.operators.linking import prune_histories
from cardwarden.operators.time_joins import Timeline, has_few_periods_per_key
from cardwarden.schemas import SOURCE_DIMENSIONS, Table
from cardwarden.sources.tables import Tables
from cardwarden.sources.warehouse import Draft, Release

CARD_OWNERS = Table(
    "state_report_owners",
    "card_num string, passport string, fio string, phone string, "
    "passport_valid_to timestamp_ntz, valid_to timestamp_ntz, "
    "effective_from timestamp_ntz, effective_to timestamp_ntz",
)

# Metadata key for the owners table's lineage: source history version and first day covered.
_OWNERS_LINEAGE_KEY = f"{CARD_OWNERS.name} made from"


def store_owners(draft: Draft, first_day: date) -> None:
    """Store the owner periods for reports from ``first_day`` onward, unless already up to date."""
    if _has_fresh_owners(draft, first_day):
        return
    draft.overwrite(
        CARD_OWNERS,
        build_person_periods(prune_histories(draft.histories(), first_day, date.max)),
    )
    draft.notes[_OWNERS_LINEAGE_KEY] = {
        "histories": _version(draft),
        "first_day": str(first_day),
        "shallow": has_few_periods_per_key(draft.read(CARD_OWNERS), "card_num"),
    }


def read_stored_owners(
    tables: Tables, blacklist: DataFrame, days: Sequence[date]
) -> Timeline | None:
    """Return the stored owner periods for alerts on ``days``, or ``None`` if missing or stale."""
    if not (isinstance(tables, Release) and _has_fresh_owners(tables, min(days))):
        return None
    periods = tables.read(
        CARD_OWNERS, overlaps_days(min(days), shift_day(max(days), 1))
    )
    owners = Timeline(with_blacklist_flag(periods, blacklist), "card_num")
    if tables.notes[_OWNERS_LINEAGE_KEY]["shallow"]:
        owners.has_deep_keys = False
    return owners


def _has_fresh_owners(release: Release, first_day: date) -> bool:
    lineage = release.notes.get(_OWNERS_LINEAGE_KEY, {})
    return lineage.get("histories") == _version(release) and lineage[
        "first_day"
    ] <= str(first_day)


def _version(release: Release) -> str:
    return release.version_of(*(dimension.history for dimension in SOURCE_DIMENSIONS))
