"""Timeline and point-in-time queries over the dimension history tables."""

from collections.abc import Mapping
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwarden.functions.times import (
    calendar_day,
    day_start,
    timestamp_literal,
    interval_seconds,
)
from cardwarden.functions.versions import (
    PERIOD_COLUMNS,
    covers,
    is_live,
    period_end_exclusive,
)
from cardwarden.history.quality import ENTITY, labelled
from cardwarden.operators.frames import create_literal_df, union_by_name
from cardwarden.operators.linking import owner_periods
from cardwarden.operators.neighbours import with_neighbours
from cardwarden.operators.periods import merge_periods
from cardwarden.operators.skew import salted_join
from cardwarden.schemas import Dimension
from cardwarden.sources.tables import Histories


def find_attribute_changes(history: DataFrame, dimension: Dimension) -> DataFrame:
    """Return one row per attribute change between consecutive live versions, with string values."""
    key = dimension.key
    attributes = dimension.attributes
    versions = history.filter(is_live() & F.col("effective_from").isNotNull())
    version_pairs = with_neighbours(
        versions,
        [key],
        [*PERIOD_COLUMNS, *attributes],
        attributes,
        {"before": -1},
        F.isnotnull("before"),
    )
    comparisons = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.col("before")[name].cast("string").alias("old_value"),
            F.col(name).cast("string").alias("new_value"),
        )
        for name in attributes
    )
    attribute_values = version_pairs.select(
        key,
        F.col("effective_from").alias("changed_at"),
        F.inline(F.array(*comparisons)),
    )
    return attribute_values.filter(~F.col("old_value").eqNullSafe(F.col("new_value")))


def build_ownership_timeline(histories: Histories) -> DataFrame:
    """Return the periods in which each card belonged to an account, client and passport."""
    columns = ["card_num", "account_num", "client_id", "passport_num", *PERIOD_COLUMNS]
    return owner_periods(histories).select(*columns).distinct()


def summarize_portfolio(histories: Histories, as_of: datetime) -> DataFrame:
    """Count each client's accounts, expired accounts and cards as of a point in time."""
    is_effective = is_live() & covers(timestamp_literal(as_of))
    is_expired = F.col("valid_to") < timestamp_literal(as_of.date())
    accounts = (
        histories.accounts.filter(is_effective)
        .groupBy(F.col("client").alias("client_id"), "account_num")
        .agg(F.bool_or(is_expired).alias("ended"))
    )
    cards = salted_join(histories.cards.filter(is_effective), accounts, ["account_num"])
    holdings = union_by_name(
        [
            histories.clients.filter(is_effective).select(
                "client_id", F.lit(True).alias("is_client")
            ),
            accounts,
            cards.select("client_id", "card_num").distinct(),
        ]
    )
    counts = holdings.groupBy("client_id").agg(
        F.count("account_num").alias("accounts"),
        F.count_if("ended").alias("ended_accounts"),
        F.count("card_num").alias("cards"),
        F.bool_or("is_client").alias("is_client"),
    )
    return counts.filter("is_client").drop("is_client")


def count_live_keys_by_day(
    histories: Mapping[Dimension, DataFrame], last_day: date, num_days: int = 365
) -> DataFrame:
    """Count the keys live at the end of each day, and the keys gained and lost that day.

    Each key's versions are merged into whole-day periods and only the period boundaries are
    counted, so the work doesn't grow with the number of days.
    """
    day_before = last_day - timedelta(days=num_days)
    day_after = last_day + timedelta(days=1)
    day_aligned_bounds = (
        F.greatest(day_start("effective_from"), timestamp_literal(day_before)).alias(
            "effective_from"
        ),
        (
            F.least(day_start(period_end_exclusive()), timestamp_literal(day_after))
            - interval_seconds(1)
        ).alias("effective_to"),
    )
    is_valid = is_live() & F.col("effective_from").isNotNull()
    periods = union_by_name(
        labelled(history.filter(is_valid), dimension, *day_aligned_bounds)
        for dimension, history in histories.items()
    )
    merged_periods = merge_periods(periods.dropna(subset="entity_key"), ENTITY)
    boundary_dates = F.array(
        F.to_date("effective_from"), F.to_date(period_end_exclusive())
    )
    boundary_events = merged_periods.select(
        "tablename", F.posexplode(boundary_dates).alias("is_loss", "snapshot_day")
    )

    table_names = [(dimension.history.name,) for dimension in histories]
    date_spine = create_literal_df(
        merged_periods.sparkSession, table_names, "tablename string"
    ).withColumn(
        "snapshot_day",
        F.explode(F.sequence(calendar_day(day_before), calendar_day(last_day))),
    )
    daily_changes = (
        union_by_name([boundary_events, date_spine])
        .groupBy("tablename", "snapshot_day")
        .agg(
            F.count_if(F.col("is_loss") == 0).alias("gained"),
            F.count_if(F.col("is_loss") == 1).alias("lost"),
        )
    )
    cumulative_window = Window.partitionBy("tablename").orderBy("snapshot_day")
    live_count = (
        F.sum(F.col("gained") - F.col("lost"))
        .over(cumulative_window)
        .alias("live_keys")
    )
    counts = daily_changes.select(
        "tablename", "snapshot_day", live_count, "gained", "lost"
    )
    return counts.filter(~F.col("snapshot_day").isin(day_before, day_after))
