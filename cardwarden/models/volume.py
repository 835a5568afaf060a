"""Forecast hourly transaction volume for a week."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwarden.functions.times import (
    DAY,
    HOUR,
    calendar_day,
    day_start,
    timestamp_literal,
    interval_seconds,
)
from cardwarden.operators.frames import union_by_name

DAYS_PER_WEEK = 7
# Initial value and half-life (in days) of the exponentially decaying extra weight for recent days.
_RECENT_WEIGHT = 1000
_HALF_LIFE = 4 * DAYS_PER_WEEK


def forecast_hourly_counts(facts: DataFrame, week_start: date) -> DataFrame:
    """Return the week's hourly ``actual`` counts and ``expected`` counts based on all prior data.

    The forecast is the weekday's baseline total, times the previous week's ratio to its baseline,
    times the hour's share of a day. Medians make it robust to one incomplete or duplicated load.
    Every prior day with a transaction contributes: recent days weigh more, and sparse days (e.g.
    from misdated transactions) less. After aggregation, the date range bounds the row count.
    """
    first_day = calendar_day(week_start)
    date_spine = facts.sparkSession.range(DAYS_PER_WEEK, numPartitions=1).select(
        F.date_add(first_day, F.col("id").cast("int")).alias("day")
    )
    deduplicated = facts.filter(
        F.col("trans_date")
        < timestamp_literal(week_start) + interval_seconds(DAYS_PER_WEEK * DAY)
    ).distinct()
    transactions = deduplicated.selectExpr(
        "to_date(trans_date) AS day", "hour(trans_date) AS at"
    )
    counts_by_hour = F.array(
        *(F.count_if(F.col("at") == hour) for hour in range(24))
    ).alias("hours")
    daily = (
        union_by_name([date_spine, transactions])
        .groupBy("day")
        .agg(F.count("at").alias("total"), counts_by_hour)
    )

    age_days = F.datediff(first_day, "day")
    total = F.col("total")
    weight = F.col("weight")
    recency = 1 + _RECENT_WEIGHT * F.pow(0.5, age_days / _HALF_LIFE)
    hourly = daily.select(
        "day",
        F.posexplode("hours").alias("hour", "actual"),
        F.when(age_days > 0, total).alias("total"),
        F.when(age_days > 0, F.ceil(F.sqrt(total) * recency)).alias("weight"),
    )

    hour_window = Window.partitionBy("hour")
    weekday_window = Window.partitionBy("hour", F.weekday("day"))
    weighted_median = F.percentile(total, 0.5, weight)
    baseline = F.coalesce(
        weighted_median.over(weekday_window), weighted_median.over(hour_window)
    )
    trend = F.median(F.when(age_days <= DAYS_PER_WEEK, total / F.col("usual"))).over(
        hour_window
    )
    pooled_share, weekday_share = (
        F.sum(weight * (F.col("actual") / total)).over(window)
        / F.sum(weight).over(window)
        for window in (hour_window, weekday_window)
    )
    share = (pooled_share + F.coalesce(weekday_share, pooled_share)) / 2
    expected = F.coalesce(
        F.col("usual") * F.coalesce(trend, F.lit(1.0)) * share, F.lit(0.0)
    )
    forecast = hourly.withColumn("usual", baseline).withColumn("expected", expected)
    hour_start = (day_start("day") + F.col("hour") * interval_seconds(HOUR)).alias(
        "hour_start"
    )
    return forecast.filter(age_days <= 0).select(hour_start, "actual", "expected")
