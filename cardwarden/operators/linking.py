"""Point-in-time joins of transactions to the card, account, client and terminal dimensions.

The three owner histories are joined to each other first. The much larger fact table then needs
one join instead of three, and is never joined on a skewed account or client key.
"""

from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from cardwarden.functions.versions import (
    PERIOD_COLUMNS,
    has_period,
    is_live,
    overlaps_days,
)
from cardwarden.operators.periods import resolve_overlaps
from cardwarden.operators.sizing import materialize_lookup_for
from cardwarden.operators.skew import Measured, Profile, salted_join
from cardwarden.operators.time_joins import Timeline, intersect_periods, join_as_of
from cardwarden.sources.tables import Histories


def filter_effective_versions(history: DataFrame) -> DataFrame:
    """Return the non-deleted versions that have a non-empty validity period."""
    return history.filter(is_live() & has_period()).drop("deleted_flg")


def trim_card_numbers(cards: DataFrame) -> DataFrame:
    """Trim card numbers to match those in transactions. The source pads strings with spaces."""
    if cards.schema["card_num"].dataType == BinaryType():
        return cards
    return cards.withColumn("card_num", F.trim("card_num"))


def prune_histories(histories: Histories, first_day: date, last_day: date) -> Histories:
    """Keep only the versions whose validity period overlaps the date range."""
    overlaps = overlaps_days(first_day, last_day)
    pruned = {
        name: history.filter(overlaps) for name, history in vars(histories).items()
    }
    return replace(histories, **pruned)


def owner_periods(histories: Histories) -> DataFrame:
    """Join card, account and client versions, intersecting their validity periods."""
    accounts = filter_effective_versions(histories.accounts).withColumnRenamed(
        "client", "client_id"
    )
    client_accounts = intersect_periods(
        accounts, filter_effective_versions(histories.clients), "client_id"
    )
    return intersect_periods(
        trim_card_numbers(filter_effective_versions(histories.cards)),
        client_accounts,
        "account_num",
    )


def join_owners_ignoring_time(
    cards: DataFrame, accounts: DataFrame, clients: DataFrame
) -> DataFrame:
    """Join cards, accounts and clients on their keys, ignoring validity periods."""
    version_columns = [*PERIOD_COLUMNS, "deleted_flg", "create_dt", "update_dt"]
    cards, accounts, clients = (
        df.drop(*version_columns) for df in (cards, accounts, clients)
    )
    client_accounts = salted_join(
        accounts.withColumnRenamed("client", "client_id"), clients, ["client_id"]
    )
    return salted_join(trim_card_numbers(cards), client_accounts, ["account_num"])


def terminal_periods(terminals: DataFrame, *columns: Column | str) -> DataFrame:
    """Return effective terminal versions, with the join key renamed to match the facts."""
    key = F.col("terminal_id").alias("terminal")
    return filter_effective_versions(terminals).select(key, *columns, *PERIOD_COLUMNS)


def build_card_lookup(facts: DataFrame, owners: DataFrame, *columns: str) -> Timeline:
    """Build a lookup of owner periods, projected to ``columns``, for joining to ``facts``."""
    return Timeline(
        materialize_lookup_for(
            facts, owners.select("card_num", *columns, *PERIOD_COLUMNS)
        ),
        "card_num",
    )


def join_cards(facts: Profile, lookup: Timeline, how: str = "inner") -> DataFrame:
    """Join each fact to every :func:`build_card_lookup` period valid for its card at the time."""
    return join_as_of(facts.rows, lookup, "card_num", "trans_date", how, facts)


def join_owners(
    facts: Measured, owners: DataFrame, *columns: str, how: str = "inner"
) -> DataFrame:
    """Join each fact to ``columns`` of every owner period valid for its card at the time."""
    facts = Profile.of(facts)
    return join_cards(facts, build_card_lookup(facts.rows, owners, *columns), how)


def join_terminals(
    df: DataFrame,
    lookup: DataFrame | Timeline,
    facts: Measured,
    condition: Column | None = None,
) -> DataFrame:
    """Left-join ``df``, derived from ``facts``, to every terminal period valid at the time.

    Unmatched rows and rows that don't satisfy ``condition`` are kept once, with nulls.
    """
    return join_as_of(df, lookup, "terminal", "trans_date", "left", facts, condition)


def resolve_city_periods(terminals: DataFrame) -> DataFrame:
    """Resolve one ``city`` per terminal at any time, taking the minimum if versions conflict."""
    city_periods = terminal_periods(terminals, "terminal_city").dropna()
    return resolve_overlaps(
        city_periods, "terminal", F.min("terminal_city").alias("city")
    )


def with_city(facts: DataFrame, terminals: DataFrame) -> DataFrame:
    """Add the terminal's ``city`` as of the transaction time, keeping one row per fact."""
    return join_terminals(
        facts, materialize_lookup_for(facts, resolve_city_periods(terminals)), facts
    )
