"""Passport and contract validity checks: use after blocking and upcoming expirations."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwarden.fraud import rules
from cardwarden.functions.measures import successful_total
from cardwarden.functions.times import timestamp_literal
from cardwarden.functions.versions import is_current
from cardwarden.operators.frames import union_by_name
from cardwarden.operators.linking import join_owners, trim_card_numbers
from cardwarden.operators.sizing import materialize_if_large
from cardwarden.operators.skew import salted_join
from cardwarden.sources.tables import Histories


def _is_after_blocking() -> Column:
    return F.col("blocked_at") <= F.col("trans_date")


def detect_passport_misuse(
    facts: DataFrame, histories: Histories, blacklist: DataFrame
) -> DataFrame:
    """Apply rule 1 as of event time: a blacklisted passport counts only from ``blocked_at``."""
    owners = rules.build_person_periods(histories, blacklist).filter(
        F.least("blocked_at", "passport_valid_to") <= F.col("effective_to")
    )
    joined = join_owners(facts, owners, "passport", "blocked_at", "passport_valid_to")
    reason = F.when(_is_after_blocking(), "blocked").when(
        rules.is_passport_expired(), "expired"
    )
    flagged = (
        rules.to_events(joined).withColumn("reason", reason).dropna(subset="reason")
    )
    return flagged.select("trans_id", "event_dt", "passport", "reason", "blocked_at")


def compute_blacklist_exposure(
    facts: DataFrame, histories: Histories, blacklist: DataFrame
) -> DataFrame:
    """Aggregate each blacklisted passport's deduplicated operations after it was blocked."""
    owners = rules.build_person_periods(histories, blacklist).filter(
        F.col("blocked_at") <= F.col("effective_to")
    )
    flagged = (
        join_owners(facts, owners, "passport", "blocked_at")
        .filter(_is_after_blocking())
        .distinct()
    )
    return flagged.groupBy("passport", "blocked_at").agg(
        F.count("*").alias("operations"),
        F.countDistinct("card_num").alias("cards"),
        successful_total().alias("success_amount"),
        F.max("trans_date").alias("last_dt"),
    )


def find_expiring_documents(
    facts: DataFrame, histories: Histories, day: date, days_ahead: int = 30
) -> DataFrame:
    """Find current passports and contracts expiring soon, with card count and last use time."""
    clients = histories.clients.filter(is_current())
    accounts = histories.accounts.filter(is_current()).withColumnRenamed(
        "client", "client_id"
    )
    cards = trim_card_numbers(histories.cards.filter(is_current())).select(
        "account_num", "card_num"
    )
    document_columns = ["kind", "client_id", "document_num", "expires_at"]

    def select_expiring(
        df: DataFrame, kind: str, number_column: str, expiry_column: str
    ) -> DataFrame:
        expires_soon = F.col(expiry_column).between(
            timestamp_literal(day), timestamp_literal(day + timedelta(days=days_ahead))
        )
        expiring = df.filter(expires_soon).select(
            F.lit(kind), "client_id", number_column, expiry_column
        )
        return expiring.toDF(*document_columns).distinct()

    passports = select_expiring(
        clients, "passport", "passport_num", "passport_valid_to"
    )
    contracts = salted_join(
        select_expiring(accounts, "contract", "account_num", "valid_to"),
        clients.select("client_id").distinct(),
        ["client_id"],
        measured_on=accounts,
    )
    affected_accounts = union_by_name(
        [
            salted_join(
                accounts.select("client_id", "account_num"), passports, ["client_id"]
            ),
            contracts.withColumn("account_num", F.col("document_num")),
        ]
    )
    affected_cards = salted_join(cards, affected_accounts.distinct(), ["account_num"])
    affected_cards = materialize_if_large(
        affected_cards.select(*document_columns, "card_num").distinct()
    )
    last_use = facts.groupBy("card_num").agg(F.max("trans_date").alias("last_used"))
    card_usage = affected_cards.join(last_use, "card_num", "left")
    return (
        union_by_name([passports, contracts, card_usage])
        .groupBy(*document_columns)
        .agg(F.count("card_num").alias("cards"), F.max("last_used").alias("last_used"))
    )
