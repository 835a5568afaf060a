"""Exact activity aggregates. Identical fact rows are deduplicated."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwarden.functions.measures import (
    to_money_total,
    operation_totals,
    successful_total,
    total,
)
from cardwarden.operators.linking import join_owners, owner_periods, with_city
from cardwarden.sources.tables import Histories


def aggregate_client_daily_activity(
    facts: DataFrame, histories: Histories, trailing_days: int = 7
) -> DataFrame:
    """Return one row per client and active day, with totals for the prior ``trailing_days``."""
    operations = join_owners(facts, owner_periods(histories), "client_id").distinct()
    count, rejects, amount = operation_totals()
    daily = operations.groupBy(
        "client_id", F.to_date("trans_date").alias("trans_day")
    ).agg(
        count,
        rejects,
        F.countDistinct("card_num").alias("cards"),
        F.countDistinct("terminal").alias("terminals"),
        amount,
    )
    client_window = Window.partitionBy("client_id").orderBy("day_number")
    trailing_window = client_window.rangeBetween(-trailing_days, -1)
    return daily.withColumn("day_number", F.unix_date("trans_day")).select(
        *daily.columns,
        F.coalesce(F.sum("operations").over(trailing_window), F.lit(0)).alias(
            "prior_operations"
        ),
        to_money_total(F.sum("amount").over(trailing_window)).alias("prior_amount"),
        (F.col("day_number") - F.lag("day_number").over(client_window)).alias(
            "idle_days"
        ),
    )


def build_turnover_rollup(facts: DataFrame, terminals: DataFrame) -> DataFrame:
    """Roll up turnover by day, city and type; ``group_level`` counts the rolled-up columns."""
    rollup_columns = ["trans_day", "city", "oper_type"]
    facts_with_city = with_city(facts.dropna(subset="trans_date"), terminals).distinct()
    per_card = (
        facts_with_city.withColumn("trans_day", F.to_date("trans_date"))
        .groupBy(*rollup_columns, "card_num")
        .agg(F.count("*").alias("operations"), successful_total().alias("turnover"))
    )
    totals = per_card.rollup(*rollup_columns).agg(
        F.bit_count(F.grouping_id()).alias("group_level"),
        F.sum("operations").alias("operations"),
        F.countDistinct("card_num").alias("cards"),
        total("turnover").alias("turnover"),
    )
    return totals.select(
        "group_level", *rollup_columns, "operations", "cards", "turnover"
    )
