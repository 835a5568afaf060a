"""Skew-resistant ``lead`` and ``lag`` over groups of any size.

A standard window processes each group in a single task. Here hot groups are split into range
buckets and the window runs per bucket. A second pass over the few boundary rows fills in values
from adjacent buckets, so the result is identical to that of a standard window.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cardwarden.operators.pieces import SplitPoints, find_split_points
from cardwarden.operators.skew import Profile

PrepareFn = Callable[[Profile], DataFrame]


def with_neighbours(
    source: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str],
    offsets: Mapping[str, int],
    keep: Column | None = None,
    prepare: PrepareFn = lambda table: table.rows,
) -> DataFrame:
    """Add one column per entry in ``offsets``, holding ``columns`` from the row at that offset.

    Rows are partitioned by ``keys`` and sorted by ``order``, ascending with nulls last. Negative
    offsets act as ``lag``. The new columns are structs, null if the offset is outside the group.
    The result is filtered by ``keep``, which may reference the new columns.

    ``prepare`` transforms the profiled ``source`` into the rows to sort, for example with joins.
    Hot groups are detected by preparing the same sample used to plan those joins, so the full
    source is joined only once and is not materialized.
    """
    profile = Profile(source, shared=True)
    df, values = prepare(profile), F.struct(*columns)
    keep = F.lit(True) if keep is None else keep
    sort_columns = [F.asc_nulls_last(name) for name in order]

    def build_offset_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            name: F.lead(values, offset).over(window)
            for name, offset in offsets.items()
        }

    split_points = (
        None
        if profile.fits_one_task
        else _find_tiebroken_split_points(prepare(profile.sample), keys, order)
    )
    if not split_points:
        return df.withColumns(
            build_offset_columns(Window.partitionBy(*keys).orderBy(sort_columns))
        ).filter(keep)

    # Break ties between identical rows by input partition ID, which is stable across task retries.
    bucketed = split_points.number(
        df.withColumn("_tie", F.xxhash64(F.spark_partition_id()))
    )
    bucket_window = Window.partitionBy(*keys, "_piece").orderBy(sort_columns)
    max_offset = max(map(abs, offsets.values()))
    row_number = F.row_number().over(bucket_window)
    near_boundary = (row_number <= max_offset) | F.lead("_piece", max_offset).over(
        bucket_window
    ).isNull()
    bucket_results = bucketed.withColumns(
        {
            **build_offset_columns(bucket_window),
            "_place": row_number,
            "_edge": F.isnotnull("_piece") & near_boundary,
        }
    )

    is_boundary = F.col("_edge")
    boundary_window = Window.partitionBy(
        *keys, F.when(~is_boundary, F.col("_piece"))
    ).orderBy("_piece", "_place")
    filled = bucket_results.filter(is_boundary | keep).withColumns(
        {
            name: F.coalesce(name, F.when(is_boundary, value))
            for name, value in build_offset_columns(boundary_window).items()
        }
    )
    return filled.filter(keep).select(*df.columns, *offsets)


def _find_tiebroken_split_points(
    sample: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> SplitPoints | None:
    tiebreaker = F.xxhash64(F.monotonically_increasing_id())
    return find_split_points(
        sample.withColumn("_tie", tiebreaker), keys, [*order, "_tie"]
    )
