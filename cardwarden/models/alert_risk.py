"""Rank alerts by how far they deviate from the person's historical behaviour.

Each transaction is scored on three features: amount, city and time of day. Each feature yields a
*surprisal*, its negative log-likelihood given the person's earlier days, and their sum is the
risk score. To prevent leakage, profiles use no data from the alert's own day or later.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwarden.fraud.rules import build_person_periods
from cardwarden.functions.measures import log_amount
from cardwarden.operators.linking import (
    join_owners,
    join_terminals,
    resolve_city_periods,
)
from cardwarden.operators.running import order_groups
from cardwarden.operators.skew import salted_join
from cardwarden.sources.scratch import materialize
from cardwarden.sources.tables import Histories

SURPRISAL_COLUMNS = ["amount_surprise", "city_surprise", "time_surprise"]

_HOURS_PER_DAYPART = 6
_DAYPARTS_PER_DAY = 24 // _HOURS_PER_DAYPART
# Log amounts are modelled with Student's t distribution. The degrees of freedom also serve as the
# pseudo-count of the prior when estimating the variance.
_DEGREES_OF_FREEDOM = 4
_PRIOR_VARIANCE = 1.0

_CONTEXT_KEYS = ["passport", "day_number", "place", "part_of_day"]


def rank_alerts(alerts: DataFrame, facts: DataFrame, histories: Histories) -> DataFrame:
    """Return the detailed alerts with surprisals, ``risk_score`` and a per-day ``risk_rank``."""
    alert_events = materialize(alerts).withColumn("trans_date", F.col("event_dt"))
    passports = alert_events.select(F.col("passport").alias("passport_num")).distinct()
    flagged_clients = salted_join(
        histories.clients, passports, ["passport_num"], "left_semi"
    )
    owners = build_person_periods(replace(histories, clients=flagged_clients))
    cities = materialize(resolve_city_periods(histories.terminals))
    transactions = join_terminals(
        join_owners(facts, owners, "passport"), cities, facts
    ).distinct()
    alert_events = _with_context_keys(
        join_terminals(alert_events, cities, alert_events)
    )
    with_profiles = salted_join(
        alert_events,
        build_behavior_profiles(_with_context_keys(transactions)),
        _CONTEXT_KEYS,
        "left",
    )

    with_surprisals = with_profiles.fillna(
        0, ["past_operations", "past_in_city", "past_at_time"]
    ).select(*alerts.columns, "city", "past_operations", *_surprisal_scores())
    scored = with_surprisals.withColumn(
        "risk_score", F.round(sum(map(F.col, SURPRISAL_COLUMNS)), 6)
    )
    ranking = order_groups(
        scored.withColumn("calm", -F.col("risk_score")),
        ["report_dt"],
        ["calm", *(name for name in alerts.columns if name != "report_dt")],
    ).with_earlier(F.sum, ahead=F.lit(1))
    rank = F.coalesce("ahead", F.lit(0)) + 1
    return ranking.rows.withColumn("risk_rank", rank).drop("calm", "ahead")


def build_behavior_profiles(transactions: DataFrame) -> DataFrame:
    """Compute statistics over prior days for each observed person, day, city and daypart.

    Transactions are pre-aggregated, so a window partition has at most days * cities * 4 rows.
    """
    aggregates = {
        "operations": F.count("*"),
        "amounts": F.count(log_amount()),
        "logs": F.sum(log_amount()),
        "squares": F.sum(log_amount() ** 2),
    }
    daily = transactions.groupBy(*_CONTEXT_KEYS).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )

    def sum_prior_days(column: str, *extra_keys: str) -> Column:
        window = Window.partitionBy("passport", *extra_keys).orderBy("day_number")
        return F.sum(column).over(window.rangeBetween(Window.unboundedPreceding, -1))

    return daily.select(
        *_CONTEXT_KEYS,
        *(sum_prior_days(name).alias(f"past_{name}") for name in aggregates),
        sum_prior_days("operations", "place").alias("past_in_city"),
        sum_prior_days("operations", "part_of_day").alias("past_at_time"),
    )


def _with_context_keys(transactions: DataFrame) -> DataFrame:
    """Add the profile join keys. The city is wrapped in a struct to make its join null-safe."""
    return transactions.withColumns(
        {
            "day_number": F.unix_date(F.to_date("trans_date")),
            "place": F.struct("city"),
            "part_of_day": F.floor(F.hour("trans_date") / _HOURS_PER_DAYPART),
        }
    )


def _surprisal_scores() -> list[Column]:
    past_count = F.col("past_operations")
    amount_count = F.col("past_amounts")
    mean = F.try_divide("past_logs", amount_count)
    sum_sq_deviations = F.col("past_squares") - amount_count * mean**2
    variance = (sum_sq_deviations + _DEGREES_OF_FREEDOM * _PRIOR_VARIANCE) / (
        amount_count + _DEGREES_OF_FREEDOM
    )
    excess = F.greatest(log_amount() - mean, F.lit(0.0))
    scores = (
        (_DEGREES_OF_FREEDOM + 1)
        / 2
        * F.log1p(excess**2 / variance / _DEGREES_OF_FREEDOM),
        F.when(
            F.col("city").isNotNull(),
            F.log((past_count + 2) / (F.col("past_in_city") + 1)),
        ),
        F.log((past_count + _DAYPARTS_PER_DAY) / (F.col("past_at_time") + 1)),
    )
    return [
        F.coalesce(score, F.lit(0.0)).alias(name)
        for score, name in zip(scores, SURPRISAL_COLUMNS)
    ]
