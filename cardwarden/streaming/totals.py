"""Streaming jobs that maintain aggregates incrementally and handle arbitrarily late data."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwarden.functions.measures import (
    to_money_total,
    combined_totals,
    operation_totals,
    refused,
)
from cardwarden.functions.times import (
    MINUTE,
    calendar_day,
    hour_start,
    timestamp_literal,
    interval_seconds,
)
from cardwarden.operators.bursts import aggregate_to_spans, with_burst_start
from cardwarden.operators.frames import (
    collect_distinct_days,
    drop_existing_keys,
    prefilter_by_keys,
    union_by_name,
)
from cardwarden.operators.sizing import repartition_by_row_count
from cardwarden.operators.skew import Profile
from cardwarden.schemas import OPERATIONS, TOTAL_TYPE, Table, partition_by_day
from cardwarden.sources.scratch import materialize
from cardwarden.sources.tables import Tables
from cardwarden.sources.warehouse import Draft, Release
from cardwarden.streaming.sink import StreamJob

SESSION_GAP = 30 * MINUTE
# Compact a day's hourly totals into one directory once they span this many directories.
ADDITIONS_PER_FOLD = 16
# Above this many days, repartition sessions by day first, or each task would write small files.
DAYS_PER_TASK = 64

_TOTALS_DDL = f"operations bigint, rejects bigint, amount {TOTAL_TYPE}"

TERMINAL_HOURS = Table(
    "agg_terminal_hours",
    f"terminal string, hour_start timestamp_ntz, {_TOTALS_DDL}",
    (partition_by_day("hour_start"),),
)
COUNTED_OPERATIONS = Table(
    "state_counted_operations", OPERATIONS.schema, (partition_by_day("trans_date"),)
)
CARD_SESSIONS = Table(
    "agg_card_sessions",
    f"card_num string, session_start timestamp_ntz, session_end timestamp_ntz, {_TOTALS_DDL}",
    (partition_by_day("session_end"),),
)


def terminal_hours(facts: DataFrame) -> StreamJob:
    """Build the job for hourly totals per terminal; read them with :func:`read_hourly_totals`.

    Identical operations are deduplicated within and across batches. Each batch appends only its
    deltas, and a daily partition is compacted only once enough deltas have accumulated.
    """

    def write_batch(draft: Draft, batch_df: DataFrame) -> None:
        batch_df = materialize(batch_df.distinct())
        counted_df = draft.read_days(
            COUNTED_OPERATIONS, collect_distinct_days(batch_df, F.to_date("trans_date"))
        )
        draft.append(
            COUNTED_OPERATIONS,
            drop_existing_keys(batch_df, counted_df, OPERATIONS.columns),
        )
        new_df = draft.read_apart_from(draft.base, COUNTED_OPERATIONS)
        hour = hour_start("trans_date").alias("hour_start")
        draft.append(
            TERMINAL_HOURS, new_df.groupBy("terminal", hour).agg(*operation_totals())
        )
        if days_to_compact := draft.stored_days(
            TERMINAL_HOURS, min_folders=ADDITIONS_PER_FOLD
        ):
            compacted_df = _sum_by_terminal_hour(
                draft.read_days(TERMINAL_HOURS, days_to_compact)
            )
            draft.replace_partitions(TERMINAL_HOURS, compacted_df, days_to_compact)

    valid_df = facts.dropna(subset=["terminal", "trans_date"])
    return StreamJob(
        "terminal_hours", valid_df, write_batch, (TERMINAL_HOURS, COUNTED_OPERATIONS)
    )


def read_hourly_totals(tables: Tables) -> DataFrame:
    """Sum the deltas written by :func:`terminal_hours` into one row per terminal and hour."""
    return _sum_by_terminal_hour(tables.read(TERMINAL_HOURS))


def card_sessions(facts: DataFrame, gap: int = SESSION_GAP) -> StreamJob:
    """Build the card sessionization job; a late operation can extend a session or merge two.

    Sessions are partitioned by end date. A partition is rewritten only if one of its sessions
    changes, which is determined from card numbers and timestamps alone. The affected partitions
    are then merged with the batch in a single shuffle by card and written from its output.
    """

    def write_batch(draft: Draft, batch_df: DataFrame) -> None:
        new_spans = materialize(_operations_as_spans(batch_df, gap))
        affected_days = _find_affected_days(new_spans, draft, gap)
        spans = _assign_bursts(
            draft.read_days(CARD_SESSIONS, affected_days), new_spans, gap
        )
        bursts = spans.groupBy("card_num", F.col("burst_start").alias("session_start"))
        sessions = bursts.agg(
            F.max("span_end").alias("session_end"), *combined_totals()
        )
        output_days = {
            *affected_days,
            *collect_distinct_days(new_spans, F.to_date("span_end")),
        }
        draft.replace_partitions(
            CARD_SESSIONS,
            sessions,
            affected_days,
            gather=len(output_days) > DAYS_PER_TASK,
        )

    valid_df = facts.dropna(subset=["card_num", "trans_date"])
    return StreamJob("card_sessions", valid_df, write_batch, (CARD_SESSIONS,))


def _sum_by_terminal_hour(deltas: DataFrame) -> DataFrame:
    return deltas.groupBy("terminal", "hour_start").agg(*combined_totals())


def _operations_as_spans(batch_df: DataFrame, gap: int) -> DataFrame:
    """Convert operations to spans; only hot keys justify a shuffle to pre-aggregate by slot."""
    is_hot = F.xxhash64("card_num").isin(*Profile(batch_df).hot_keys(["card_num"]))
    operation_spans = batch_df.filter(~is_hot).select(
        "card_num",
        F.col("trans_date").alias("span_start"),
        F.col("trans_date").alias("span_end"),
        F.lit(1).alias("operations"),
        F.when(refused(), 1).otherwise(0).alias("rejects"),
        to_money_total(F.col("amt")).alias("amount"),
    )
    slot_spans = aggregate_to_spans(
        batch_df.filter(is_hot), "card_num", "trans_date", gap, *operation_totals()
    )
    return union_by_name([operation_spans, slot_spans.drop("slot")])


def _assign_bursts(sessions: DataFrame, spans: DataFrame, gap: int) -> DataFrame:
    """Union stored sessions with new spans and assign each row its ``burst_start``."""
    span_bounds = {
        "span_start": F.col("session_start"),
        "span_end": F.col("session_end"),
    }
    all_spans = union_by_name([sessions.withColumns(span_bounds), spans])
    partitioned_df = repartition_by_row_count(
        all_spans, Profile(all_spans).rows_to_split, "card_num"
    )
    return with_burst_start(partitioned_df, "card_num", gap)


def _find_affected_days(spans: DataFrame, release: Release, gap: int) -> list[date]:
    """Return the end dates of stored sessions that share a burst with any of the new ``spans``."""
    if not release.stored_days(CARD_SESSIONS):
        return []
    bursts = _assign_bursts(_read_candidate_sessions(release, spans, gap), spans, gap)
    burst_window = Window.partitionBy("card_num", "burst_start")
    flagged_df = bursts.withColumn(
        "has_news", F.bool_or(F.isnull("session_end")).over(burst_window)
    )
    return collect_distinct_days(
        flagged_df.filter("has_news"), F.to_date("session_end")
    )


def _read_candidate_sessions(release: Release, spans: DataFrame, gap: int) -> DataFrame:
    """Read the stored sessions that may be within ``gap`` of new ``spans`` for the same card."""
    min_day_expr = F.greatest(
        F.to_date(F.min("span_start") - interval_seconds(gap)), calendar_day(date.min)
    )
    min_day, max_span_end = spans.agg(min_day_expr, F.max("span_end")).first()
    days = [day for day in release.stored_days(CARD_SESSIONS) if day >= min_day]
    starts_in_range = F.col("session_start") <= timestamp_literal(
        max_span_end
    ) + interval_seconds(gap)
    sessions = release.read_days(CARD_SESSIONS, days).filter(starts_in_range)
    return prefilter_by_keys(sessions, spans, ["card_num"])
