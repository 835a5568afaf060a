"""Detect signs of compromised cards, client records and terminals.

Identical fact rows are deduplicated.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwarden.fraud.card_patterns import detect_amount_guessing
from cardwarden.functions.measures import is_successful, successful_total, total
from cardwarden.functions.times import DAY, interval_seconds
from cardwarden.functions.versions import PERIOD_COLUMNS, is_live
from cardwarden.history.timelines import find_attribute_changes
from cardwarden.operators.frames import union_by_name
from cardwarden.operators.linking import join_owners, owner_periods, trim_card_numbers
from cardwarden.operators.neighbours import with_neighbours
from cardwarden.operators.periods import resolve_overlaps
from cardwarden.operators.sizing import materialize_if_large, materialize_lookup_for
from cardwarden.operators.skew import salted_join
from cardwarden.operators.time_joins import intersect_periods, join_as_of
from cardwarden.schemas import CLIENTS, DELETED, WITHDRAW
from cardwarden.sources.scratch import materialize
from cardwarden.sources.tables import Histories

# Attributes changed in an account takeover to receive verification codes or pass identity checks.
CREDENTIALS = ("phone", "passport_num")


def detect_cash_outs(
    facts: DataFrame, histories: Histories, window_seconds: int = 3 * DAY
) -> DataFrame:
    """Aggregate withdrawals within ``window_seconds`` after a client's phone or passport changed.

    Each withdrawal is attributed to the most recent preceding change.
    """
    changes = find_attribute_changes(histories.clients, CLIENTS)
    changes = changes.filter(F.col("column_name").isin(*CREDENTIALS))
    change_times = materialize_if_large(
        changes.select("client_id", "changed_at").distinct()
    )
    changed_at = F.col("changed_at")
    risk_periods = with_neighbours(
        change_times, ["client_id"], ["changed_at"], ["changed_at"], {"next": 1}
    )
    period_end = F.least(
        changed_at + interval_seconds(window_seconds), "next.changed_at"
    ) - interval_seconds(1)
    risk_periods = risk_periods.withColumns(
        {"effective_from": changed_at, "effective_to": period_end}
    )
    cards = materialize_if_large(
        owner_periods(histories).select("card_num", "client_id", *PERIOD_COLUMNS)
    )
    owners = intersect_periods(cards, risk_periods, "client_id")

    withdrawals = facts.filter(is_successful() & (F.col("oper_type") == WITHDRAW))
    cash_outs = join_owners(withdrawals, owners, "client_id", "changed_at").distinct()
    return cash_outs.groupBy("client_id", "changed_at").agg(
        F.count("*").alias("withdrawals"),
        total("amt").alias("amount"),
        F.min("trans_date").alias("first_dt"),
    )


def detect_use_after_deletion(facts: DataFrame, histories: Histories) -> DataFrame:
    """Aggregate operations per card and terminal made while it was marked as deleted.

    The three fraud rules never join to deleted versions. An overlapping live version takes
    precedence over a deletion.
    """
    terminals = histories.terminals.withColumnRenamed("terminal_id", "terminal")
    dimensions = [
        ("card", "card_num", trim_card_numbers(histories.cards)),
        ("terminal", "terminal", terminals),
    ]
    flagged_facts = union_by_name(
        join_as_of(
            facts,
            materialize_lookup_for(facts, _get_deleted_periods(history, key)),
            key,
            "trans_date",
        )
        .distinct()
        .withColumns({"kind": F.lit(kind), "entity_key": F.col(key)})
        for kind, key, history in dimensions
    )
    return flagged_facts.groupBy("kind", "entity_key").agg(
        F.count("*").alias("operations"),
        successful_total().alias("success_amount"),
        F.max("trans_date").alias("last_dt"),
    )


def score_common_points_of_compromise(facts: DataFrame) -> DataFrame:
    """Score each terminal by how many cards used there were later targeted by amount guessing.

    A high victim count may indicate card skimming. ``expected`` is the victim count at the
    baseline rate, and ``score`` is the excess in standard deviations, or 0 if there are no
    victims at any terminal.
    """
    compromised_cards = (
        detect_amount_guessing(facts)
        .groupBy("card_num")
        .agg(F.min("first_dt").alias("stolen_by"))
    )
    valid_facts = facts.dropna(subset=["card_num", "terminal", "trans_date"])
    visits = valid_facts.groupBy("card_num", "terminal").agg(
        F.min("trans_date").alias("first_visit")
    )
    joined = salted_join(
        visits,
        materialize(compromised_cards),
        ["card_num"],
        "left",
        measured_on=valid_facts,
    )
    victims = F.count_if(F.col("first_visit") < F.col("stolen_by")).alias("victims")
    terminal_stats = materialize(
        joined.groupBy("terminal").agg(F.count("*").alias("cards"), victims)
    )

    (baseline_rate,) = terminal_stats.agg(F.sum("victims") / F.sum("cards")).first()
    expected = F.col("cards") * (baseline_rate or 0.0)
    score = F.coalesce(
        F.try_divide(F.col("victims") - expected, F.sqrt(expected)), F.lit(0.0)
    )
    return terminal_stats.withColumns({"expected": expected, "score": score})


def _get_deleted_periods(history: DataFrame, key: str) -> DataFrame:
    is_deletion = F.col("deleted_flg") == DELETED
    deleted_keys = history.filter(is_deletion).select(key).distinct()
    versions = salted_join(
        history.filter(is_deletion | is_live()), deleted_keys, [key], "left_semi"
    )
    periods = resolve_overlaps(
        materialize_if_large(versions), key, F.bool_and(is_deletion).alias("deleted")
    )
    return periods.filter("deleted").select(key, *PERIOD_COLUMNS)
