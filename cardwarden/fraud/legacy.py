"""Fraud report using the legacy rules, for teams reconciling results during a migration.

It intentionally differs from :mod:`cardwarden.fraud.rules` in three ways:

* an operation is joined to every historical version of its keys, which duplicates alerts;
* a city change counts regardless of the time between operations;
* only the second city change in a person's entire history is flagged.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwarden.fraud import rules
from cardwarden.functions.measures import is_successful
from cardwarden.functions.times import day_end_exclusive, timestamp_literal, is_on_days
from cardwarden.operators.frames import top_row_per_key, nulls_last_key, union_by_name
from cardwarden.operators.linking import trim_card_numbers
from cardwarden.operators.sizing import materialize_lookup_for
from cardwarden.operators.skew import Profile, salted_join
from cardwarden.schemas import REP_FRAUD
from cardwarden.sources.scratch import materialize
from cardwarden.sources.tables import Histories

_CONTACT_COLUMNS = ["fio", "phone"]


def legacy_report(
    facts: DataFrame,
    histories: Histories,
    blacklist: DataFrame,
    day: date,
    successful_only: bool = False,
) -> DataFrame:
    """Build one day's report. ``facts`` must cover all days, since rule 3 needs the full history.

    With ``successful_only``, rule 3 counts only the changes that start with a successful operation.
    """
    day_facts = facts.filter(is_on_days("trans_date", [day]))
    cards = trim_card_numbers(histories.cards).select("card_num", "account_num")
    accounts = histories.accounts.withColumnRenamed("client", "client_id")
    active_cards = salted_join(
        cards, day_facts.select("card_num").distinct(), ["card_num"], "left_semi"
    )
    card_clients = materialize(link_cards_to_clients(active_cards, accounts, day))

    people = rules.to_person_records(histories.clients, blacklist)
    flagged = salted_join(
        day_facts,
        count_document_alerts_per_card(card_clients, people, day),
        ["card_num"],
    )
    holders = _get_card_holders(
        cards, accounts, rules.to_person_records(histories.clients), card_clients
    )
    changes = find_all_city_changes(
        facts, holders, histories.terminals, successful_only
    )
    alert_dfs = rules.to_events(_explode_by_count(flagged)), rules.to_city_alerts(
        find_second_city_changes(changes, day)
    )
    return union_by_name(df.select(*REP_FRAUD.columns) for df in alert_dfs)


def link_cards_to_clients(
    cards: DataFrame, accounts: DataFrame, day: date
) -> DataFrame:
    """Map cards to clients; ``ways`` counts the card and account version pairs that join them.

    Versions whose contract has expired by ``day`` are counted separately and flagged ``ended``.
    """
    is_expired = rules.breaks_contract_rule().alias("ended")
    grouped_contracts = _with_report_date(accounts, day).groupBy(
        "account_num", "client_id", is_expired
    )
    card_accounts = cards.groupBy("card_num", "account_num").agg(
        F.count("*").alias("ways")
    )
    joined = salted_join(card_accounts, grouped_contracts.count(), ["account_num"])
    multiplicity = F.sum(F.col("ways") * F.col("count")).alias("ways")
    return joined.groupBy("card_num", "client_id", "ended").agg(multiplicity)


def count_document_alerts_per_card(
    card_clients: DataFrame, people: DataFrame, day: date
) -> DataFrame:
    """Return the rule 1 and 2 alerts raised by one operation on each card, with their ``count``.

    Equivalent versions are pre-aggregated to avoid join fan-out. Cards without alerts are omitted.
    """
    is_invalid = rules.breaks_passport_rule().alias("invalid")
    grouped_versions = _with_report_date(people, day).groupBy(
        "client_id", *rules.PERSON_COLUMNS, is_invalid
    )
    rule_conditions = {
        rules.PASSPORT_RULE: F.col("invalid"),
        rules.CONTRACT_RULE: F.col("ended"),
    }
    owners = salted_join(
        card_clients,
        grouped_versions.count(),
        ["client_id"],
        where=F.expr("invalid OR ended"),
    )
    return rules.explode_by_rule(owners, rule_conditions).withColumn(
        "count", F.col("count") * F.col("ways")
    )


def find_all_city_changes(
    facts: DataFrame, holders: DataFrame, terminals: DataFrame, successful_only: bool
) -> DataFrame:
    """Find city changes across all owner and terminal versions.

    Joining to every version duplicates an event, but only the last duplicate in sort order can be
    followed by another city. To avoid this fan-out, ``holders`` has one row per card and passport,
    and terminals are deduplicated by ID and city.
    """
    cities = (
        terminals.select("terminal_id", "terminal_city")
        .distinct()
        .toDF("terminal", "city")
    )
    holders = materialize_lookup_for(facts, holders)

    def join_holders_and_cities(profile: Profile) -> DataFrame:
        events = rules.to_events(
            salted_join(profile.rows, holders, ["card_num"], measured_on=profile)
        )
        return salted_join(events, cities, ["terminal"], "left", measured_on=profile)

    tie_breakers = (
        [*_CONTACT_COLUMNS, "oper_result"] if successful_only else _CONTACT_COLUMNS
    )
    changes = rules.find_city_changes(
        facts.filter(F.isnotnull("trans_date")), join_holders_and_cities, tie_breakers
    )
    return changes.filter(is_successful()) if successful_only else changes


def find_second_city_changes(changes: DataFrame, day: date) -> DataFrame:
    """Return the day's city changes that have exactly one earlier change for the same person.

    Earlier days are pre-aggregated into one row per person with a null timestamp, which sorts
    first. This limits each window partition to roughly one row per second of the day.
    """
    event_time = F.col("event_dt")
    detail_columns = (
        F.when(event_time >= timestamp_literal(day), F.col(name)).alias(name)
        for name in ("event_dt", *_CONTACT_COLUMNS)
    )
    change_counts = (
        changes.filter(event_time < day_end_exclusive(day))
        .groupBy("passport", *detail_columns)
        .count()
    )
    running_window = Window.partitionBy("passport").orderBy("event_dt")
    same_second_window = running_window.rangeBetween(
        Window.currentRow, Window.currentRow
    )
    prior_count = F.sum("count").over(running_window) - F.sum("count").over(
        same_second_window
    )
    second_changes = change_counts.withColumn("earlier", prior_count).filter(
        F.col("earlier") == 1
    )
    return _explode_by_count(second_changes).select(
        "passport", "event_dt", *_CONTACT_COLUMNS
    )


def compare_reports(corrected: DataFrame, legacy: DataFrame) -> DataFrame:
    """Compare each alert's row count between the corrected and legacy reports."""
    combined = union_by_name(
        [corrected.withColumn("is_corrected", F.lit(True)), legacy]
    )
    alert_counts = combined.groupBy("event_type", "passport", "event_dt").agg(
        F.count("is_corrected").alias("corrected_rows"),
        F.count_if(F.isnull("is_corrected")).alias("as_written_rows"),
    )
    corrected_count = F.col("corrected_rows")
    legacy_count = F.col("as_written_rows")
    status = (
        F.when(legacy_count == 0, "only_corrected")
        .when(corrected_count == 0, "only_as_written")
        .when(corrected_count == legacy_count, "same")
        .otherwise("count_differs")
    )
    return alert_counts.withColumn("status", status)


def _get_card_holders(
    cards: DataFrame, accounts: DataFrame, people: DataFrame, card_clients: DataFrame
) -> DataFrame:
    """Return all cards for these clients' passports, with the contact details that sort last."""

    def deduplicate_contacts(df: DataFrame, key: str) -> DataFrame:
        contacts = df.select(key, *rules.PERSON_COLUMNS)
        return top_row_per_key(
            contacts, [key, "passport"], [nulls_last_key(*_CONTACT_COLUMNS)]
        )

    active_passports = people.join(
        card_clients.select("client_id").distinct(), "client_id"
    ).select("passport")
    active_people = salted_join(
        people, active_passports.distinct(), ["passport"], "left_semi"
    )
    accounts = accounts.select("account_num", "client_id").distinct()
    holders = salted_join(
        accounts, deduplicate_contacts(active_people, "client_id"), ["client_id"]
    )
    holders = salted_join(
        cards.distinct(), deduplicate_contacts(holders, "account_num"), ["account_num"]
    )
    return deduplicate_contacts(holders, "card_num")


def _with_report_date(df: DataFrame, day: date) -> DataFrame:
    return df.withColumn("report_dt", timestamp_literal(day))


def _explode_by_count(df: DataFrame) -> DataFrame:
    return df.withColumn("copy", F.explode(F.sequence(F.lit(1), "count")))
