"""Time windows with partition sizes bounded by the time range, regardless of rows per key."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwarden.functions.times import epoch_seconds, interval_seconds


def explode_window_days(
    df: DataFrame, time_col: str, lookback_seconds: int
) -> DataFrame:
    """Replicate each row to every ``window_day`` whose lookback window can include it.

    A trailing window can then be partitioned by day and still span midnight.
    """
    days = F.sequence(
        F.to_date(time_col),
        F.to_date(F.col(time_col) + interval_seconds(lookback_seconds)),
    )
    return df.withColumn("window_day", F.explode(days))


def aggregate_to_spans(
    df: DataFrame, key: str, time_col: str, gap_seconds: int, *aggregates: Column
) -> DataFrame:
    """Aggregate rows into one span (min to max time) per key and ``slot`` of ``gap_seconds``.

    Rows in one slot are never more than ``gap_seconds`` apart, so they belong to the same burst.
    """
    return df.groupBy(key, time_slot(time_col, gap_seconds).alias("slot")).agg(
        F.min(time_col).alias("span_start"),
        F.max(time_col).alias("span_end"),
        *aggregates
    )


def time_slot(time_col: str, gap_seconds: int) -> Column:
    """Return the index of the ``gap_seconds``-wide slot that contains the timestamp."""
    return F.floor(epoch_seconds(time_col) / gap_seconds)


def with_burst_start(spans: DataFrame, key: str, gap_seconds: int) -> DataFrame:
    """Sessionize spans by adding ``burst_start``; a gap over ``gap_seconds`` starts a new burst."""
    window = Window.partitionBy(key).orderBy("span_start", "span_end")
    max_prior_end = F.max("span_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    starts_burst = F.coalesce(
        F.col("span_start") > max_prior_end + interval_seconds(gap_seconds), F.lit(True)
    )
    marked = spans.withColumn("burst_start", F.when(starts_burst, F.col("span_start")))
    return marked.withColumn("burst_start", F.max("burst_start").over(window))
