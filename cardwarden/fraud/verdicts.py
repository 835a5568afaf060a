"""Evaluate the fraud rules against investigator verdicts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwarden.fraud.rules import CITY_RULE, CONTRACT_RULE, PASSPORT_RULE
from cardwarden.functions.times import day_start
from cardwarden.operators.frames import top_row_per_key, union_by_name

# Verdict values that resolve a case.
CONFIRMED = "CONFIRMED"
DISMISSED = "DISMISSED"

# The event_type of transactions that no rule flagged.
NO_RULE = "none"

_RULES = (PASSPORT_RULE, CONTRACT_RULE, CITY_RULE)


def get_latest_verdicts(verdicts: DataFrame) -> DataFrame:
    """Return the latest ``verdict`` per ``trans_id``; a null ``decided_at`` sorts as earliest."""
    latest = top_row_per_key(verdicts, ["trans_id"], ["decided_at", "verdict_id"])
    return latest.select("trans_id", "verdict")


def compute_rule_quality(
    facts: DataFrame, alerts: DataFrame, verdicts: DataFrame
) -> DataFrame:
    """Count total, confirmed and dismissed transactions per day and rule.

    A transaction is keyed by id and day, and counts once under each rule that flagged it, or under
    ``none``. ``hit_rate`` (precision) is confirmed over resolved. ``fraud_share`` (recall) is the
    rule's share of the day's confirmed fraud; under ``none`` it is the share all rules missed.
    """
    transaction_keys = ["trans_id", "report_dt"]
    dated_facts = facts.select("trans_id", day_start("trans_date").alias("report_dt"))
    combined = union_by_name(
        [dated_facts, alerts.select(*transaction_keys, "event_type")]
    ).dropna(subset=transaction_keys)
    violated_rules = (
        F.when(F.bool_or(F.col("event_type") == rule), rule) for rule in _RULES
    )
    transactions = combined.groupBy(*transaction_keys).agg(
        F.concat_ws(",", *violated_rules).alias("rules")
    )
    with_verdicts = transactions.join(get_latest_verdicts(verdicts), "trans_id", "left")
    per_rule_set = with_verdicts.groupBy("report_dt", "rules").agg(
        F.count("*").alias("operations"),
        F.count_if(F.col("verdict") == CONFIRMED).alias("confirmed"),
        F.count_if(F.col("verdict") == DISMISSED).alias("dismissed"),
    )

    rules = F.split(
        F.when(F.col("rules") == "", NO_RULE).otherwise(F.col("rules")), ","
    )
    daily_confirmed = F.sum("confirmed").over(Window.partitionBy("report_dt"))
    per_rule = per_rule_set.withColumn("fraud", daily_confirmed).withColumn(
        "event_type", F.explode(rules)
    )
    sums = (
        F.sum(name).alias(name) for name in ("operations", "confirmed", "dismissed")
    )
    totals = per_rule.groupBy("report_dt", "event_type", "fraud").agg(*sums)
    resolved_count = F.col("confirmed") + F.col("dismissed")
    return totals.withColumns(
        {
            "hit_rate": F.try_divide("confirmed", resolved_count),
            "fraud_share": F.try_divide("confirmed", "fraud"),
        }
    ).drop("fraud")
