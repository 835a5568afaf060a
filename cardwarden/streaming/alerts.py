"""Streaming jobs that apply the fraud rules to incoming transactions.

Each micro-batch is evaluated against the dimension histories in the current release, so a daily
load takes effect without a restart. Card ownership periods are computed and stored once per
version of the histories; each micro-batch uses only the periods for its own cards and days.
"""

from collections.abc import Callable
from datetime import date
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwarden.fraud import rules
from cardwarden.functions.times import (
    day_end_exclusive,
    timestamp_literal,
    interval_seconds,
)
from cardwarden.functions.versions import overlaps_days
from cardwarden.ingest.blacklist import read_blacklist
from cardwarden.operators.frames import (
    top_row_per_key,
    prefilter_by_keys,
    nulls_last_key,
    union_by_name,
)
from cardwarden.operators.linking import build_card_lookup, join_owners
from cardwarden.operators.skew import Profile
from cardwarden.schemas import (
    FACT_BLACKLIST,
    REP_FRAUD,
    SOURCE_DIMENSIONS,
    TERMINALS,
    Table,
)
from cardwarden.session import run_concurrently
from cardwarden.sources.warehouse import Draft
from cardwarden.streaming.sink import StreamJob

_SIGHTING_DDL = "passport string, event_dt timestamp_ntz, trans_id string, city string"

DOCUMENT_ALERTS = Table("alerts_documents", f"trans_id string, {REP_FRAUD.schema}")
CITY_HOPS = Table(
    "alerts_city_hops", f"{_SIGHTING_DDL}, next_dt timestamp_ntz, next_city string"
)
OPEN_SIGHTINGS = Table("state_open_sightings", _SIGHTING_DDL)

_OWNERSHIP_DDL = "card_num string, effective_from timestamp_ntz, effective_to timestamp_ntz, passport string"
CARD_PASSPORTS = Table("state_card_passports", _OWNERSHIP_DDL)
CARD_DOCUMENTS = Table(
    "state_card_documents",
    f"{_OWNERSHIP_DDL}, fio string, phone string, blacklisted boolean, passport_valid_to timestamp_ntz, "
    "valid_to timestamp_ntz",
)

_OWNER_HISTORIES = [dimension.history for dimension in SOURCE_DIMENSIONS]
_LAST_HOP_DAY_KEY = "city hops through"


def document_alerts(facts: DataFrame, blacklist: DataFrame | None = None) -> StreamJob:
    """Build the job for fraud rules 1 and 2. Transactions may arrive in any order.

    Each micro-batch is joined only to the few owners whose documents are invalid by its last day.
    ``blacklist`` defaults to the warehouse's; if given, it is assumed static while the job runs.
    """
    static_blacklist_version = uuid4().hex

    def build_owner_periods(draft: Draft) -> DataFrame:
        blacklist_df = read_blacklist(draft) if blacklist is None else blacklist
        return rules.build_person_periods(draft.histories(), blacklist_df)

    def write_batch(draft: Draft, batch: DataFrame) -> None:
        first_day, last_day = _day_range(batch)
        if first_day is None:
            return
        blacklist_version = (
            draft.version_of(FACT_BLACKLIST)
            if blacklist is None
            else static_blacklist_version
        )
        _rebuild_if_stale(
            draft,
            CARD_DOCUMENTS,
            partial(build_owner_periods, draft),
            blacklist_version,
        )
        owners = _prune_periods_to_batch(
            draft.read(CARD_DOCUMENTS), batch, first_day, last_day
        )
        flagged_owners = rules.filter_document_violations(
            owners.withColumn("report_dt", timestamp_literal(last_day))
        )
        events = rules.to_events(
            join_owners(
                batch, flagged_owners, *rules.PERSON_COLUMNS, *rules.DOCUMENT_COLUMNS
            )
        )
        draft.append(DOCUMENT_ALERTS, rules.document_alerts(events))

    return StreamJob("document_alerts", facts, write_batch, (DOCUMENT_ALERTS,))


def city_hops(facts: DataFrame) -> StreamJob:
    """Build the job for fraud rule 3. Transactions must arrive as complete days in date order.

    City hops are also detected across micro-batches. Only a person's last location event can pair
    with a later batch, and only if it falls in the batch's final hour, so those events are the only
    state. Storing them in a table rather than per-key streaming state lets a skewed passport's
    rows be spread over many tasks.
    """
    return StreamJob("city_hops", facts, _write_city_hops, (CITY_HOPS, OPEN_SIGHTINGS))


def _day_range(batch: DataFrame) -> tuple[date | None, date | None]:
    day_col = F.to_date("trans_date")
    return tuple(batch.agg(F.min(day_col), F.max(day_col)).first())


def _rebuild_if_stale(
    draft: Draft,
    table: Table,
    build_fn: Callable[[], DataFrame],
    extra_version: str = "",
) -> None:
    """Rebuild a table if the owner histories or ``extra_version`` changed since its last build."""
    version_key = f"{table.name} made from"
    version = draft.version_of(*_OWNER_HISTORIES) + extra_version
    if draft.notes.get(version_key) != version:
        draft.overwrite(table, build_fn())
        draft.notes[version_key] = version


def _prune_periods_to_batch(
    periods: DataFrame, batch: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    return prefilter_by_keys(
        periods.filter(overlaps_days(first_day, last_day)), batch, ["card_num"]
    )


def _write_city_hops(draft: Draft, batch: DataFrame) -> None:
    first_day, last_day = _day_range(batch)
    if first_day is None:
        return
    if (
        processed_through := draft.notes.get(_LAST_HOP_DAY_KEY)
    ) and first_day <= date.fromisoformat(processed_through):
        raise ValueError(
            f"operations of {first_day} arrived after {processed_through} was finished"
        )

    _rebuild_if_stale(
        draft, CARD_PASSPORTS, lambda: rules.build_passport_periods(draft.histories())
    )
    owners = _prune_periods_to_batch(
        draft.read(CARD_PASSPORTS), batch, first_day, last_day
    )
    terminals = draft.read(TERMINALS.history, overlaps_days(first_day, last_day))
    locate = rules.build_locator_from_owners(
        build_card_lookup(batch, owners, "passport"), terminals
    )
    previous_state = draft.read(OPEN_SIGHTINGS)
    hops = rules.city_hops(
        batch, lambda profile: union_by_name([previous_state, locate(profile)])
    )
    in_final_hour = F.col("trans_date") >= day_end_exclusive(
        last_day
    ) - interval_seconds(rules.HOP_LIMIT_SECONDS)
    final_hour_events = locate(Profile(batch.filter(in_final_hour))).select(
        *OPEN_SIGHTINGS.columns
    )
    next_state = top_row_per_key(
        final_hour_events, ["passport"], [nulls_last_key(*rules.LOCATION_EVENT_COLUMNS)]
    )
    run_concurrently(
        draft.spark,
        lambda: draft.append(CITY_HOPS, hops),
        lambda: draft.overwrite(OPEN_SIGHTINGS, next_state),
    )
    draft.notes[_LAST_HOP_DAY_KEY] = str(last_day)
