"""Detect suspicious operation sequences on a single card. Identical fact rows are deduplicated."""

from functools import reduce
from itertools import pairwise
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwarden.functions.measures import (
    to_money_total,
    operation_totals,
    is_successful,
)
from cardwarden.functions.times import MINUTE, epoch_seconds, seconds_between
from cardwarden.operators.bursts import explode_window_days
from cardwarden.operators.neighbours import with_neighbours
from cardwarden.schemas import REJECT


def detect_amount_guessing(
    facts: DataFrame, num_rejects: int = 3, window_seconds: int = 20 * MINUTE
) -> DataFrame:
    """Find successes directly after ``num_rejects`` rejects, with strictly decreasing amounts.

    This pattern suggests that someone is probing for the card's available balance.
    """
    valid_facts = facts.dropna(subset=["card_num", "trans_date", "amt"])
    lag_offsets = {f"try_{index}": index - num_rejects for index in range(num_rejects)}
    first_attempt = F.col("try_0")
    amounts = [*(F.col(name)["amt"] for name in lag_offsets), F.col("amt")]
    conditions = [
        is_successful(),
        seconds_between(first_attempt["trans_date"], F.col("trans_date"))
        <= window_seconds,
        *(F.col(name)["oper_result"] == REJECT for name in lag_offsets),
        *(previous > current for previous, current in pairwise(amounts)),
    ]
    matches = with_neighbours(
        valid_facts,
        keys=["card_num"],
        order=["trans_date", "trans_id", "amt", "oper_result"],
        columns=["trans_date", "amt", "oper_result"],
        offsets=lag_offsets,
        keep=reduce(and_, conditions),
        prepare=lambda profile: profile.rows.distinct(),
    )
    return matches.select(
        "card_num",
        "trans_id",
        F.col("trans_date").alias("event_dt"),
        "amt",
        first_attempt["trans_date"].alias("first_dt"),
        first_attempt["amt"].alias("first_amt"),
    )


def detect_high_velocity(
    facts: DataFrame, min_operations: int = 5, window_seconds: int = 10 * MINUTE
) -> DataFrame:
    """Find timestamps where a card has at least ``min_operations`` in the last ``window_seconds``.

    Facts are pre-aggregated per second and the window is partitioned by card and day. Even for
    a hot key, a partition has at most one row per second of the day and its lookback period.
    """
    per_second = (
        facts.dropna(subset=["card_num", "trans_date"])
        .distinct()
        .groupBy("card_num", F.col("trans_date").alias("event_dt"))
        .agg(*operation_totals())
    )
    running_window = Window.partitionBy("card_num", "window_day").orderBy("second")
    expired_window = running_window.rangeBetween(
        Window.unboundedPreceding, -window_seconds
    )

    def trailing_sum(name: str) -> Column:
        # Subtracting two running sums is O(1) per row; a sliding frame is recomputed for each row.
        return F.sum(name).over(running_window) - F.coalesce(
            F.sum(name).over(expired_window), F.lit(0)
        )

    exploded = explode_window_days(per_second, "event_dt", window_seconds)
    trailing_totals = exploded.withColumn(
        "second", epoch_seconds("event_dt")
    ).withColumns(
        {name: trailing_sum(name) for name in ("operations", "rejects", "amount")}
    )
    is_event_day = F.to_date("event_dt") == F.col("window_day")
    return trailing_totals.filter(
        is_event_day & (F.col("operations") >= min_operations)
    ).select(
        "card_num",
        "event_dt",
        "operations",
        "rejects",
        to_money_total(F.col("amount")).alias("amount"),
    )
