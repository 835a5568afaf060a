"""Identity and network analyses, each run on a directory of tables."""

from pyspark.sql import DataFrame, SparkSession

from cardwarden.identity import duplicates, network
from cardwarden.ingest.blacklist import read_blacklist
from cardwarden.operators.linking import join_owners_ignoring_time
from cardwarden.schemas import ACCOUNTS, CARDS, CLIENTS
from cardwarden.sources.tables import open_exports
from cardwarden.sources.warehouse import open_tables


def shared_passports(spark: SparkSession, folder: str) -> DataFrame:
    """Find passports held concurrently by multiple clients, which rule 3 treats as one person."""
    return duplicates.find_concurrently_held_passports(
        open_tables(spark, folder).read(CLIENTS.history)
    )


def match_duplicate_clients(spark: SparkSession, folder: str) -> DataFrame:
    """Find likely duplicate client records by exact birth date and fuzzy name match."""
    return duplicates.find_likely_duplicates(
        open_exports(spark, folder).source(CLIENTS)
    )


def identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group the client records that are connected through passports or phones."""
    return network.find_connected_clients(
        open_tables(spark, folder).read(CLIENTS.history)
    )


def blacklist_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Count hops over shared passports or phones from each client to a blacklisted one."""
    tables = open_tables(spark, folder)
    return network.compute_blacklist_distances(
        tables.read(CLIENTS.history), read_blacklist(tables)
    )


def spread_card_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Score terminals and cards by their exposure to the cards of blacklisted clients."""
    exports = open_exports(spark, folder)
    owners = join_owners_ignoring_time(*map(exports.source, (CARDS, ACCOUNTS, CLIENTS)))
    return network.propagate_card_risk(exports.facts(), owners, read_blacklist(exports))
