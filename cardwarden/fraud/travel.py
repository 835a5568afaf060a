"""Analyses of travel between cities, used to tune rule 3."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwarden.fraud.rules import (
    HOP_LIMIT_SECONDS,
    find_city_changes,
    city_hops,
    build_locator,
)
from cardwarden.functions.times import MINUTE, interval_seconds
from cardwarden.operators.bursts import explode_window_days
from cardwarden.operators.sizing import repartition_by_row_count
from cardwarden.operators.skew import Profile
from cardwarden.sources.tables import Histories

SWEEP_MINUTES = (5, 15, 30, 60, 120, 360, 1440)


def summarize_hop_routes(facts: DataFrame, histories: Histories) -> DataFrame:
    """Aggregate hops per ordered city pair. Neighbouring towns show high counts and long gaps.

    Gaps are whole seconds under an hour, so the exact median needs at most 3,600 counters.
    """
    route_keys = ["from_city", "to_city"]
    hops = city_hops(facts, build_locator(facts, histories))
    hops = hops.withColumnsRenamed({"city": "from_city", "next_city": "to_city"})
    hop_counts = hops.groupBy(*route_keys, "passport", "gap_seconds").count()
    gap_stats = hop_counts.groupBy(*route_keys).agg(
        F.min("gap_seconds").alias("min_gap_seconds"),
        F.percentile("gap_seconds", 0.5, F.col("count")).alias("median_gap_seconds"),
    )
    route_counts = hop_counts.groupBy(*route_keys).agg(
        F.sum("count").alias("hops"), F.countDistinct("passport").alias("passports")
    )
    return route_counts.join(gap_stats, route_keys)


def sweep_hop_limits(
    facts: DataFrame, histories: Histories, limits: Sequence[int] = SWEEP_MINUTES
) -> DataFrame:
    """Count the hops, people and person-days rule 3 would flag for each limit, in minutes."""
    gap = F.col("gap_seconds")
    changes = find_city_changes(
        facts, build_locator(facts, histories), within=max(limits) * MINUTE
    )
    count_cols = {limit: f"under_{limit}" for limit in limits}
    per_day = changes.groupBy("passport", F.to_date("event_dt")).agg(
        *(
            F.count_if(gap < limit * MINUTE).alias(name)
            for limit, name in count_cols.items()
        )
    )
    per_person = per_day.groupBy("passport").agg(
        *(F.sum(name).alias(name) for name in count_cols.values()),
        *(
            F.count_if(F.col(name) > 0).alias(f"days_{name}")
            for name in count_cols.values()
        ),
    )
    limit_metrics = (
        F.struct(
            F.lit(limit).alias("limit_minutes"),
            F.coalesce(F.sum(name), F.lit(0)).alias("hops"),
            F.count_if(F.col(name) > 0).alias("passports"),
            F.coalesce(F.sum(f"days_{name}"), F.lit(0)).alias("passport_days"),
        )
        for limit, name in count_cols.items()
    )
    return per_person.agg(F.array(*limit_metrics).alias("outcomes")).select(
        F.inline("outcomes")
    )


def find_multi_city_windows(
    facts: DataFrame, histories: Histories, window_seconds: int = HOP_LIMIT_SECONDS
) -> DataFrame:
    """Find timestamps at which a person transacted in multiple cities within ``window_seconds``.

    Spark has no distinct count over a sliding window frame. Instead, each event emits +1 when it
    occurs and -1 when it expires or the same city recurs; the running sum of these deltas is the
    count. Windows are partitioned by person and day, and the task count scales with the input.

    Duplicates cancel out, so they are only deduplicated within each input partition, which spreads
    heavily duplicated rows across many tasks.
    """
    event_time = F.col("event_dt")
    partition_cols = ["passport", "window_day"]
    profile = Profile(facts, shared=True)
    events = (
        build_locator(facts, histories)(profile)
        .select("passport", "event_dt", "city")
        .dropna()
    )
    tagged = events.withColumn("_input", F.spark_partition_id())
    row_count = profile.rows_to_split
    deduped = (
        repartition_by_row_count(tagged, row_count, *tagged.columns)
        .distinct()
        .drop("_input")
    )
    daily_events = repartition_by_row_count(
        explode_window_days(deduped, "event_dt", window_seconds),
        row_count,
        *partition_cols,
    )
    next_time_in_city = F.lead(event_time).over(
        Window.partitionBy(*partition_cols, "city").orderBy(event_time)
    )
    intervals = daily_events.withColumn(
        "until",
        F.least(next_time_in_city, event_time + interval_seconds(window_seconds)),
    )
    boundary_expr = F.posexplode(F.array(event_time, "until")).alias("off", "event_dt")
    boundaries = intervals.select(*partition_cols, boundary_expr)
    deltas = boundaries.groupBy(*partition_cols, "event_dt").agg(
        F.sum(1 - 2 * F.col("off")).alias("change"),
        F.bool_or(F.col("off") == 0).alias("sighted"),
    )
    city_count = F.sum("change").over(
        Window.partitionBy(*partition_cols).orderBy(event_time)
    )
    is_window_day_event = F.col("sighted") & (
        F.to_date(event_time) == F.col("window_day")
    )
    flagged = deltas.withColumn("cities", city_count).filter(
        is_window_day_event & (F.col("cities") > 1)
    )
    return flagged.select("passport", "event_dt", "cities")
