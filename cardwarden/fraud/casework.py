"""Alert views for investigators. ``alerts`` are distinct rows of the detailed report."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwarden.fraud.rules import CITY_RULE, CONTRACT_RULE, PASSPORT_RULE
from cardwarden.functions.measures import total
from cardwarden.functions.times import DAY, day_start
from cardwarden.operators.bursts import time_slot, aggregate_to_spans, with_burst_start
from cardwarden.operators.sizing import materialize_if_large
from cardwarden.operators.skew import salted_join
from cardwarden.sources.scratch import materialize


def summarize_daily_alerts(alerts: DataFrame, facts: DataFrame) -> DataFrame:
    """Summarize alerts, amounts, people, first-time offenders and alert rate per day and rule."""
    per_person = alerts.groupBy("passport", "report_dt", "event_type").agg(
        F.count("*").alias("alerts"), F.sum("amt").alias("amount")
    )
    first_day = F.min("report_dt").over(Window.partitionBy("passport"))
    is_new = F.col("passport").isNotNull() & (F.col("report_dt") == first_day)
    summary = (
        per_person.withColumn("is_new", is_new)
        .groupBy("report_dt", "event_type")
        .agg(
            F.sum("alerts").alias("alerts"),
            total("amount").alias("amount"),
            F.count("passport").alias("passports"),
            F.count_if("is_new").alias("new_passports"),
        )
    )
    operation_counts = (
        facts.distinct().groupBy(day_start("trans_date").alias("report_dt")).count()
    )
    joined = summary.join(operation_counts, "report_dt")
    return joined.withColumn("alert_rate", F.col("alerts") / F.col("count")).drop(
        "count"
    )


def group_alerts_into_cases(alerts: DataFrame, gap_seconds: int = DAY) -> DataFrame:
    """Sessionize each person's alerts into cases; a gap over ``gap_seconds`` starts a new case."""
    person_alerts = alerts.select("passport", "event_dt", "trans_id", "event_type")
    person_alerts = materialize_if_large(person_alerts.dropna(subset="passport"))
    spans = with_burst_start(
        aggregate_to_spans(person_alerts, "passport", "event_dt", gap_seconds),
        "passport",
        gap_seconds,
    )
    case_alerts = salted_join(
        person_alerts.withColumn("slot", time_slot("event_dt", gap_seconds)),
        spans.select("passport", "slot", F.col("burst_start").alias("case_start")),
        ["passport", "slot"],
    )
    triggered_rules = (
        F.when(F.bool_or(F.col("event_type") == rule), rule)
        for rule in (PASSPORT_RULE, CONTRACT_RULE, CITY_RULE)
    )
    return case_alerts.groupBy("passport", "case_start").agg(
        F.max("event_dt").alias("case_end"),
        F.count("*").alias("alerts"),
        F.countDistinct("trans_id").alias("operations"),
        F.concat_ws(",", *triggered_rules).alias("rules"),
    )


def rank_flagged_terminals(
    alerts: DataFrame, facts: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` terminals per rule, ranked by the number of distinct people flagged."""
    alert_counts = (
        alerts.dropna(subset="terminal")
        .groupBy("event_type", "terminal")
        .agg(
            F.countDistinct("passport").alias("passports"), F.count("*").alias("alerts")
        )
    )
    rank_window = Window.partitionBy("event_type").orderBy(
        F.desc("passports"), F.desc("alerts"), "terminal"
    )
    ranked = alert_counts.withColumn("place", F.row_number().over(rank_window))
    top_terminals = materialize(ranked.filter(F.col("place") <= top_n))

    terminal_ids = {row.terminal for row in top_terminals.collect()}
    terminal_facts = facts.filter(F.col("terminal").isin(*terminal_ids)).distinct()
    operation_counts = terminal_facts.groupBy("terminal").agg(
        F.count("*").alias("operations")
    )
    return top_terminals.join(operation_counts, "terminal").select(
        "event_type", "place", "terminal", "passports", "alerts", "operations"
    )


def sample_for_review(alerts: DataFrame, sample_size: int = 20) -> DataFrame:
    """Take a deterministic stratified sample of up to ``sample_size`` people per day and rule.

    People, rather than alerts, are sampled in hash order. ``weight`` is the number of flagged
    people in the stratum that each sampled person represents.
    """
    stratum_keys = ["report_dt", "event_type"]
    people = materialize_if_large(
        alerts.select(*stratum_keys, "passport").dropna(subset="passport").distinct()
    )
    sample_hash = F.sha2(
        F.concat_ws("|", F.to_date("report_dt"), "event_type", "passport"), 256
    )
    rank = F.row_number().over(Window.partitionBy(*stratum_keys).orderBy("lot"))
    sampled = (
        people.withColumn("lot", sample_hash)
        .withColumn("place", rank)
        .filter(F.col("place") <= sample_size)
    )
    populations = people.groupBy(*stratum_keys).agg(F.count("*").alias("population"))
    weight = F.col("population") / F.least("population", F.lit(sample_size))
    return sampled.join(populations, stratum_keys).select(
        *stratum_keys, "passport", "population", weight.alias("weight")
    )
