"""Maintain a type 2 slowly changing dimension (SCD2) through DataFrame transformations.

Closed versions are immutable, so the ``merge_*`` functions return only the rows that replace the
open ones: versions that remain open, newly closed versions and new versions. The full updated
history is that result plus the previously closed rows.
"""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwarden.functions.times import (
    calendar_day,
    day_start,
    timestamp_literal,
    interval_seconds,
)
from cardwarden.functions.versions import (
    change_time,
    end_before,
    is_current,
    is_live,
    is_open,
)
from cardwarden.operators.frames import drop_existing_keys, union_by_name
from cardwarden.operators.neighbours import with_neighbours
from cardwarden.operators.sizing import materialize_if_large, filter_by_keys
from cardwarden.operators.skew import salted_join
from cardwarden.schemas import DELETED, LIVE, OPEN_END, Dimension

VANISHED = "vanished"
RETURNED = "returned"


def filter_changed_since(source_df: DataFrame, watermark: datetime) -> DataFrame:
    """Return source rows whose change time is strictly after the watermark.

    The predicate tests each column separately so that a database can use its indexes.
    """
    updated = F.col("update_dt")
    created = F.col("create_dt")
    return source_df.filter(
        (updated > timestamp_literal(watermark))
        | (updated.isNull() & (created > timestamp_literal(watermark)))
    )


def to_open_versions(df: DataFrame, dimension: Dimension, start: Column) -> DataFrame:
    """Convert rows of keys and attributes to open, live versions effective from ``start``."""
    scd_cols = {
        "effective_from": start,
        "effective_to": timestamp_literal(OPEN_END),
        "deleted_flg": F.lit(LIVE),
    }
    return df.withColumns(scd_cols).select(*dimension.history.columns)


def detect_key_changes(
    history_df: DataFrame, source_keys_df: DataFrame, key: str
) -> DataFrame:
    """Return deleted and restored source keys, with ``status`` ``vanished`` or ``returned``."""
    flags_df = union_by_name(
        [
            history_df.filter(is_open()).select(
                key, F.col("deleted_flg").alias("_sign")
            ),
            source_keys_df.select(key, F.lit(None).cast("string").alias("_sign")),
        ]
    )
    in_source, live, deleted = (
        F.bool_or(F.col("_sign").eqNullSafe(flag)) for flag in (None, LIVE, DELETED)
    )
    status = F.when(live & ~in_source, VANISHED).when(
        in_source & deleted & ~live, RETURNED
    )
    return flags_df.groupBy(key).agg(status.alias("status")).dropna()


def merge_source_changes(
    history_df: DataFrame,
    changes_df: DataFrame,
    source_keys_df: DataFrame,
    source_df: DataFrame,
    dimension: Dimension,
    watermark: datetime,
    run_time: datetime,
    by_day: bool = False,
) -> DataFrame:
    """Merge a source table's changes since ``watermark``, including deleted and restored keys.

    A changed row opens a version at its change time. The source doesn't record when a key was
    deleted or restored, so those versions start at ``run_time``. ``source_df`` is needed only for
    the attributes of keys that were restored unchanged. The merge is idempotent.
    With ``by_day``, changes close earlier versions as in :func:`merge_changes_by_day`.
    """
    key = dimension.key
    new_versions_df = materialize_if_large(
        _unapplied_changes(history_df, changes_df, dimension, watermark)
    )
    key_changes_df = detect_key_changes(history_df, source_keys_df, key)
    status_only_df = materialize_if_large(
        key_changes_df.join(new_versions_df.select(key), key, "left_anti")
    )
    restored_df = filter_by_keys(
        source_df, status_only_df.filter(F.col("status") == RETURNED), key
    )
    starts_df = union_by_name(
        [
            new_versions_df.select(key, F.col("effective_from").alias("_start")),
            status_only_df.withColumn("_start", timestamp_literal(run_time)),
        ]
    )
    start = F.col("_start")
    end = end_before(start)
    if by_day:
        end = F.when(F.isnull("status"), _legacy_effective_to(start)).otherwise(end)
    updated_df = _explode_versions(
        salted_join(history_df.filter(is_open()), starts_df, [key], "left"),
        dimension,
        _version(F.col("effective_from"), end, F.col("deleted_flg")),
        F.when(
            is_live() & (F.col("status") == VANISHED),
            _tombstone_version(start, timestamp_literal(OPEN_END)),
        ),
    )
    return union_by_name(
        [
            updated_df,
            new_versions_df,
            to_open_versions(restored_df, dimension, timestamp_literal(run_time)),
        ]
    )


def supersede_open_versions(
    open_df: DataFrame, new_versions_df: DataFrame, key: str
) -> DataFrame:
    """Add at most one new version per key, closing that key's open rows just before it starts."""
    starts_df = new_versions_df.select(key, F.col("effective_from").alias("_start"))
    joined_df = salted_join(open_df, starts_df, [key], "left")
    updated_df = joined_df.withColumn("effective_to", end_before(F.col("_start")))
    return union_by_name([updated_df.drop("_start"), new_versions_df])


def merge_changes_by_day(
    history_df: DataFrame,
    changes_df: DataFrame,
    dimension: Dimension,
    watermark: datetime,
) -> DataFrame:
    """Merge changes using legacy end dates, for consumers that rely on them.

    Earlier open versions end at 23:59:59 on the day before the change, which leaves a gap until
    the change itself. Deletions are not detected.
    """
    new_versions_df = materialize_if_large(
        _unapplied_changes(history_df, changes_df, dimension, watermark)
    )
    starts_df = new_versions_df.select(
        dimension.key, F.col("effective_from").alias("_start")
    )
    joined_df = salted_join(
        history_df.filter(is_open()), starts_df, [dimension.key], "left"
    )
    updated_df = joined_df.withColumn(
        "effective_to", _legacy_effective_to(F.col("_start"))
    )
    return union_by_name([updated_df.drop("_start"), new_versions_df])


def merge_snapshots(
    history_df: DataFrame,
    snapshots_df: DataFrame,
    days: Sequence[date],
    dimension: Dimension,
) -> DataFrame:
    """Merge the full snapshots for ``days``, given as one row per key and ``file_day``.

    A key with new values gets a version starting at that day's midnight. A missing key stays live
    through that midnight and is marked deleted one second later. All days are merged in one
    pass, with the same result as merging them sequentially.
    """
    key = dimension.key
    open_df = history_df.filter(is_open())
    if not days:
        return open_df
    events_df = materialize_if_large(
        _diff_snapshots(open_df, snapshots_df, days, dimension)
    )
    event_ts = F.col("_at")
    next_event_ts = F.col("_next_at")
    in_snapshot = F.col("_listed")
    tombstone = _tombstone_version(
        event_ts + interval_seconds(1), end_before(next_event_ts)
    )

    new_end = F.when(~F.col("_next_listed"), next_event_ts).otherwise(
        end_before(next_event_ts)
    )
    new_versions_df = _explode_versions(
        events_df.filter(in_snapshot | ~F.col("_first")).select("*", "_values.*"),
        dimension,
        F.when(in_snapshot, _version(event_ts, new_end, F.lit(LIVE))).otherwise(
            tombstone
        ),
    )

    is_deletion = ~in_snapshot & is_live()
    old_end = F.when(is_deletion, event_ts).otherwise(
        end_before(F.when(in_snapshot, event_ts).otherwise(next_event_ts))
    )
    updated_df = _explode_versions(
        salted_join(open_df, events_df.filter("_first").drop("_values"), [key], "left"),
        dimension,
        _version(F.col("effective_from"), old_end, F.col("deleted_flg")),
        F.when(is_deletion, tombstone),
    )
    return union_by_name([updated_df, new_versions_df])


def build_history_from_changes(
    changes_df: DataFrame, key: str, precedence: Sequence[Column | str]
) -> DataFrame:
    """Build a consistent SCD2 history from a log of changes, each starting at ``effective_from``.

    Changes with the same key and timestamp are deduplicated by highest ``precedence``. Each
    version lasts until the next, so backdated changes are placed in the correct order.
    """
    next_start = F.col("_next.effective_from")
    with_next_df = with_neighbours(
        changes_df.withColumn("_precedence", F.struct(*precedence)),
        keys=[key],
        order=["effective_from", "_precedence"],
        columns=["effective_from"],
        offsets={"_next": 1},
        keep=~next_start.eqNullSafe(F.col("effective_from")),
    )
    return with_next_df.withColumn("effective_to", end_before(next_start)).drop(
        "_precedence", "_next"
    )


def _legacy_effective_to(change_ts: Column) -> Column:
    """End a version just before the day of a later change; otherwise leave it open."""
    return end_before(F.when(F.col("effective_from") < change_ts, day_start(change_ts)))


def _unapplied_changes(
    history_df: DataFrame,
    changes_df: DataFrame,
    dimension: Dimension,
    watermark: datetime,
) -> DataFrame:
    """Convert changes to versions, skipping those whose key and start time already exist."""
    recent_df = history_df.filter(
        F.col("effective_from") > timestamp_literal(watermark)
    )
    versions_df = to_open_versions(changes_df, dimension, change_time())
    return drop_existing_keys(versions_df, recent_df, [dimension.key, "effective_from"])


def _diff_snapshots(
    open_df: DataFrame,
    snapshots_df: DataFrame,
    days: Sequence[date],
    dimension: Dimension,
) -> DataFrame:
    """Emit an event at each midnight (``_at``) when a key gets new ``_values`` or goes missing.

    Up to a key's ``_first`` event, its snapshots are compared with the stored open rows, of which
    an inconsistent history may have several. After that, only the previous snapshot is compared.
    Group sizes are bounded by the number of days.
    """
    key = dimension.key
    values = F.struct(*dimension.attributes).alias("_values")
    current_df = (
        open_df.filter(is_current() & F.col(key).isNotNull())
        .select(key, values)
        .distinct()
    )
    joined_df = snapshots_df.select(key, "file_day", values).join(
        current_df.withColumn("_stored", F.lit(True)), [key, "_values"], "left"
    )
    is_snapshot_row = F.col("file_day").isNotNull()
    snapshot_entry = F.when(
        is_snapshot_row, F.struct("file_day", F.struct("_values", "_stored"))
    )
    per_key_df = (
        union_by_name([joined_df, current_df.select(key)])
        .groupBy(key)
        .agg(
            F.map_from_entries(F.collect_list(snapshot_entry)).alias("_listings"),
            F.bool_or(~is_snapshot_row).alias("_was_live"),
        )
    )
    daily_df = per_key_df.withColumn(
        "_day", F.explode(F.array(*map(calendar_day, days)))
    ).select(
        key,
        "_was_live",
        day_start("_day").alias("_at"),
        F.try_element_at("_listings", F.col("_day")).alias("_today"),
    )

    window = Window.partitionBy(key).orderBy("_at")
    snapshot_ts = F.col("_at")
    day_values = F.col("_today._values")
    in_snapshot = F.col("_today").isNotNull()
    differs_from_stored = F.when(
        in_snapshot, F.col("_today._stored").isNull()
    ).otherwise(F.col("_was_live"))
    compared_df = daily_df.withColumns(
        {
            "_first_at": F.min(F.when(differs_from_stored, snapshot_ts)).over(window),
            "_before": F.lag(day_values).over(window),
        }
    )
    first_event_ts = F.col("_first_at")
    prev_values = F.col("_before")
    events_df = compared_df.filter(
        (snapshot_ts == first_event_ts)
        | ((snapshot_ts > first_event_ts) & ~day_values.eqNullSafe(prev_values))
    )
    return events_df.select(
        key,
        "_at",
        in_snapshot.alias("_listed"),
        (snapshot_ts == first_event_ts).alias("_first"),
        F.coalesce(day_values, prev_values).alias("_values"),
        F.lead(snapshot_ts).over(window).alias("_next_at"),
        F.lead(in_snapshot).over(window).alias("_next_listed"),
    )


def _version(start: Column, end: Column, deleted_flag: Column) -> Column:
    return F.struct(
        start.alias("effective_from"),
        end.alias("effective_to"),
        deleted_flag.alias("deleted_flg"),
    )


def _tombstone_version(start: Column, end: Column) -> Column:
    return _version(start, end, F.lit(DELETED))


def _explode_versions(
    df: DataFrame, dimension: Dimension, *versions: Column
) -> DataFrame:
    """Emit one history row per non-null version, with the input row's key and attributes."""
    dimension_cols = [dimension.key, *dimension.attributes]
    exploded_df = df.select(
        *dimension_cols, F.explode(F.array(*versions)).alias("_version")
    )
    return exploded_df.filter(F.col("_version").isNotNull()).select(
        *dimension_cols, "_version.*"
    )
