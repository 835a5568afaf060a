"""The three fraud rules.

1. The client's passport is blacklisted or has expired.
2. The account's contract has expired.
3. The same person's next transaction is under an hour later and in another city.

Each transaction is evaluated against the dimension versions effective at transaction time,
whether or not it succeeded. A document's end date is inclusive, and a document without one never
expires. People are identified by passport, across all of their cards and client records.
"""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwarden.functions.measures import full_name, is_successful
from cardwarden.functions.times import (
    HOUR,
    day_start,
    is_on_days,
    seconds_between,
    shift_day,
)
from cardwarden.operators.linking import (
    build_card_lookup,
    prune_histories,
    join_cards,
    join_terminals,
    owner_periods,
    terminal_periods,
)
from cardwarden.operators.neighbours import PrepareFn, with_neighbours
from cardwarden.operators.sizing import materialize_lookup_for
from cardwarden.operators.skew import Profile, salted_join
from cardwarden.operators.time_joins import Timeline
from cardwarden.schemas import REP_FRAUD_DETAIL, Table
from cardwarden.sources.tables import Histories, Tables

# Values of event_type.
PASSPORT_RULE = "1"
CONTRACT_RULE = "2"
CITY_RULE = "3"

HOP_LIMIT_SECONDS = HOUR

PERSON_COLUMNS = ["passport", "fio", "phone"]
DOCUMENT_COLUMNS = ["blacklisted", "passport_valid_to", "valid_to"]
# A location event records when and where a person transacted. Also used as the sort order.
LOCATION_EVENT_COLUMNS = ["event_dt", "trans_id", "city"]


def alerts(
    facts: DataFrame,
    histories: Histories,
    blacklist: DataFrame,
    report: Table = REP_FRAUD_DETAIL,
) -> DataFrame:
    """Apply all three rules, returning one ``report`` row per joined fact and violated rule.

    Facts are joined to the dimensions once, after one count and one sample for large inputs. The
    few alerts from rules 1 and 2 are passed through while rule 3 sorts the location events.
    """
    owners = build_card_lookup(
        facts,
        build_person_periods(histories, blacklist),
        *PERSON_COLUMNS,
        *DOCUMENT_COLUMNS,
    )
    return build_alerts_from_owners(facts, owners, histories.terminals, report)


def build_alerts_from_owners(
    facts: DataFrame, owners: Timeline, terminals: DataFrame, report: Table
) -> DataFrame:
    """Compute :func:`alerts` from precomputed owner periods."""
    cities = build_city_periods(terminals)
    is_location_event = F.col("event_type") == CITY_RULE

    def build_candidates(profile: Profile) -> DataFrame:
        conditions = _document_rule_conditions() | {CITY_RULE: F.isnotnull("passport")}
        per_rule = explode_by_rule(to_events(join_cards(profile, owners)), conditions)
        return join_terminals(per_rule, cities, profile, is_location_event)

    tiebreakers = [
        name for name in ("fio", "phone", "terminal", "amt") if name in report.columns
    ]
    is_alert = ~is_location_event | _is_city_change(HOP_LIMIT_SECONDS)
    flagged = _with_next_event(
        facts, build_candidates, ["passport", "event_type"], tiebreakers, is_alert
    )
    return flagged.withColumn("report_dt", day_start("event_dt")).select(
        *report.columns
    )


def read_rule_inputs(
    tables: Tables, days: Sequence[date]
) -> tuple[DataFrame, Histories]:
    """Read the facts and dimension versions needed to evaluate ``days``, which must be non-empty.

    Rule 3 looks less than an hour ahead, so only the first hour of each following day is included.
    """
    next_days = [shift_day(day, 1) for day in days]
    facts = tables.facts({*days, *next_days}).filter(
        is_on_days("trans_date", days, HOP_LIMIT_SECONDS)
    )
    return facts, prune_histories(tables.histories(), min(days), max(next_days))


def to_person_records(
    clients: DataFrame, blacklist: DataFrame | None = None
) -> DataFrame:
    """Map client rows to the report's columns, adding ``blacklisted`` if a blacklist is given."""
    people = clients.withColumnRenamed("passport_num", "passport").withColumn(
        "fio", full_name()
    )
    return people if blacklist is None else with_blacklist_flag(people, blacklist)


def with_blacklist_flag(people: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Add a ``blacklisted`` column: true if ``passport`` is on the blacklist, otherwise null."""
    flagged_passports = blacklist.withColumn("blacklisted", F.lit(True))
    return salted_join(people, flagged_passports, ["passport"], "left")


def build_person_periods(
    histories: Histories, blacklist: DataFrame | None = None
) -> DataFrame:
    """Build each card's owner periods, with the client columns from :func:`to_person_records`."""
    return owner_periods(
        replace(histories, clients=to_person_records(histories.clients, blacklist))
    )


def build_city_periods(terminals: DataFrame) -> Timeline:
    """Build a timeline of effective terminal versions with their ``city``."""
    return Timeline(
        terminal_periods(terminals, F.col("terminal_city").alias("city")), "terminal"
    )


def to_events(joined_facts: DataFrame) -> DataFrame:
    """Add ``event_dt`` (the transaction time) and ``report_dt`` (the start of that day)."""
    event_time = F.col("trans_date")
    return joined_facts.withColumns(
        {"event_dt": event_time, "report_dt": day_start(event_time)}
    )


def is_passport_expired() -> Column:
    """Check whether the passport's last valid day is before the event date."""
    return F.col("passport_valid_to") < F.col("report_dt")


def breaks_passport_rule() -> Column:
    """Return the rule 1 predicate for events that have the ``DOCUMENT_COLUMNS``."""
    return F.col("blacklisted") | is_passport_expired()


def breaks_contract_rule() -> Column:
    """Return the rule 2 predicate for events that have the ``DOCUMENT_COLUMNS``."""
    return F.col("valid_to") < F.col("report_dt")


def filter_document_violations(events: DataFrame) -> DataFrame:
    """Return the events that violate rule 1 or rule 2."""
    return events.filter(breaks_passport_rule() | breaks_contract_rule())


def document_alerts(events: DataFrame) -> DataFrame:
    """Apply rules 1 and 2 in one pass, returning one row per event and violated rule."""
    return explode_by_rule(
        filter_document_violations(events), _document_rule_conditions()
    )


def explode_by_rule(events: DataFrame, conditions: dict[str, Column]) -> DataFrame:
    """Explode each event into one row per ``event_type`` whose condition it matches."""
    matched_rules = F.array(
        *(F.when(condition, rule) for rule, condition in conditions.items())
    )
    return events.withColumn("event_type", F.explode(matched_rules)).filter(
        F.isnotnull("event_type")
    )


def build_locator(
    facts: DataFrame, histories: Histories, *person_cols: str
) -> PrepareFn:
    """Build a function mapping ``facts``, or a subset, to location events with ``person_cols``."""
    owners = build_card_lookup(
        facts, build_passport_periods(histories), "passport", *person_cols
    )
    return build_locator_from_owners(owners, histories.terminals)


def build_passport_periods(histories: Histories) -> DataFrame:
    """Build the owner periods in which the cardholder has a non-null passport."""
    return build_person_periods(histories).dropna(subset="passport")


def build_locator_from_owners(owners: Timeline, terminals: DataFrame) -> PrepareFn:
    """Build a locator (see :func:`build_locator`) from precomputed owner periods."""
    cities = build_city_periods(terminals)
    return lambda profile: join_terminals(
        to_events(join_cards(profile, owners)), cities, profile
    )


def find_city_changes(
    facts: DataFrame,
    locator: PrepareFn,
    tiebreakers: Sequence[str] = (),
    within: int | None = None,
) -> DataFrame:
    """Find events where the person's next event is in another city, under ``within`` seconds later.

    Adds ``next_dt``, ``next_city`` and ``gap_seconds``. ``tiebreakers`` are extra output columns
    that also break ties in the sort order.
    """
    return _with_next_event(
        facts, locator, ["passport"], tiebreakers, _is_city_change(within)
    ).select(
        "passport",
        *LOCATION_EVENT_COLUMNS,
        *tiebreakers,
        F.col("next.event_dt").alias("next_dt"),
        F.col("next.city").alias("next_city"),
        _seconds_to_next_event().alias("gap_seconds"),
    )


def city_hops(
    facts: DataFrame, locator: PrepareFn, tiebreakers: Sequence[str] = ()
) -> DataFrame:
    """Rule 3: flag the earlier transaction of each city change that took under an hour."""
    return to_city_alerts(
        find_city_changes(facts, locator, tiebreakers, within=HOP_LIMIT_SECONDS)
    )


def to_city_alerts(changes: DataFrame) -> DataFrame:
    """Add the report's ``event_type`` and ``report_dt`` columns to city changes."""
    return changes.withColumns(
        {"event_type": F.lit(CITY_RULE), "report_dt": day_start("event_dt")}
    )


def find_successful_hops(
    facts: DataFrame, owners: DataFrame, terminals: DataFrame
) -> DataFrame:
    """Apply rule 3 using current ``owners``, keeping hops that start with a successful transaction.

    A declined transaction still counts as the next event, so the filter is applied after pairing.
    """
    passports = materialize_lookup_for(
        facts, to_person_records(owners).select("card_num", "passport").dropna()
    )
    cities = build_city_periods(terminals)

    def to_location_events(profile: Profile) -> DataFrame:
        events = to_events(
            salted_join(profile.rows, passports, ["card_num"], measured_on=profile)
        )
        return join_terminals(events, cities, profile)

    return city_hops(facts, to_location_events, ["oper_result"]).filter(is_successful())


def _document_rule_conditions() -> dict[str, Column]:
    return {
        PASSPORT_RULE: breaks_passport_rule(),
        CONTRACT_RULE: breaks_contract_rule(),
    }


def _with_next_event(
    facts: DataFrame,
    locator: PrepareFn,
    keys: list[str],
    tiebreakers: Sequence[str],
    keep: Column,
) -> DataFrame:
    order_cols = [*LOCATION_EVENT_COLUMNS, *tiebreakers]
    return with_neighbours(
        facts, keys, order_cols, ["event_dt", "city"], {"next": 1}, keep, locator
    )


def _is_city_change(within: int | None) -> Column:
    """Check whether the next event is in another city. Never matches if either city is null."""
    city_differs = F.col("next.city") != F.col("city")
    return (
        city_differs
        if within is None
        else city_differs & (_seconds_to_next_event() < within)
    )


def _seconds_to_next_event() -> Column:
    return seconds_between(F.col("event_dt"), F.col("next.event_dt"))
