"""Running aggregates and exact medians over groups of any size.

A regular window processes each group in a single task. Here the window runs on each split of a hot
group, and each split gets a summary row (``_guest``) that aggregates the other splits. Summary rows
are included in the window and then dropped, so the result matches the regular window exactly.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cardwarden.operators.frames import union_by_name
from cardwarden.operators.pieces import find_split_points
from cardwarden.operators.sizing import input_rows, single_task_row_limit
from cardwarden.operators.skew import Profile
from cardwarden.sources.scratch import materialize

Aggregate = Callable[[str], Column]


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` and sorted by ``order``, ascending with nulls last."""

    frame: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    is_split: bool = False

    @property
    def rows(self) -> DataFrame:
        """The rows with the aggregates added so far, without internal helper columns."""
        return self.frame.drop("_hot", "_piece", "_tie")

    def with_earlier(self, agg_func: Aggregate, **values: Column) -> "OrderedGroups":
        """Add ``F.sum``, ``F.min`` or ``F.max`` of each value over the group's preceding rows.

        The group's first row gets null.
        """
        return self._with(agg_func, values, {})

    def with_place(self, weight: Column) -> "OrderedGroups":
        """Add the sum of ``weight`` over preceding rows (``below``) and the group (``size``)."""
        ranked = self._with(F.sum, {"below": weight}, {"size": weight})
        return replace(ranked, frame=ranked.frame.fillna(0, "below"))

    def _with(
        self,
        agg_func: Aggregate,
        running: Mapping[str, Column],
        totals: Mapping[str, Column],
    ) -> "OrderedGroups":
        def build_window_exprs(window: WindowSpec) -> dict[str, Column]:
            preceding = window.rowsBetween(Window.unboundedPreceding, -1)
            unbounded = window.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
            return {
                name: agg_func(name).over(preceding if name in running else unbounded)
                for name in (*running, *totals)
            }

        df = self.frame.withColumns({**running, **totals})
        group_window = Window.partitionBy(*self.keys)
        sort_cols = list(map(F.asc_nulls_last, self.order))
        if not self.is_split:
            return replace(
                self,
                frame=df.withColumns(
                    build_window_exprs(group_window.orderBy(sort_cols))
                ),
            )

        agg_exprs = (agg_func(name).alias(name) for name in (*running, *totals))
        summary_df = df.filter("_hot").groupBy(*self.keys, "_piece").agg(*agg_exprs)
        other_split_aggs = {
            name: value - F.col(name) if name in totals else value
            for name, value in build_window_exprs(
                group_window.orderBy("_piece")
            ).items()
        }
        combined_df = union_by_name(
            [df, summary_df.withColumns({**other_split_aggs, "_guest": F.lit(True)})]
        )
        split_window = Window.partitionBy(*self.keys, "_piece").orderBy(
            F.isnull("_guest"), *sort_cols
        )
        result_df = combined_df.withColumns(build_window_exprs(split_window)).filter(
            F.isnull("_guest")
        )
        return replace(self, frame=result_df.drop("_guest"))


def order_groups(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    measured_on: DataFrame | None = None,
) -> OrderedGroups:
    """Prepare ``df`` for running aggregates, splitting groups with hot keys.

    A large input is materialized first, as it is read more than once. Each row then gets a unique
    tiebreaker, so even duplicate rows can be ordered and split. ``measured_on`` is a cheaper table
    with the same key distribution; if it has no hot keys, nothing is materialized.
    """
    is_small = input_rows(df) <= single_task_row_limit(df)
    if is_small or (
        measured_on is not None and not Profile(measured_on).hot_keys(keys)
    ):
        return OrderedGroups(df, keys, order)
    materialized_df = materialize(
        df.withColumn("_tie", F.monotonically_increasing_id())
    )
    if split_points := find_split_points(
        Profile(materialized_df).sample.rows, keys, [*order, "_tie"]
    ):
        return OrderedGroups(
            split_points.number(materialized_df), keys, [*order, "_tie"], is_split=True
        )
    return OrderedGroups(materialized_df, keys, order)


def exact_median(
    counts_df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Return the median and total ``count`` per key, given each value's frequency in ``count``.

    For an even total, the two middle values are averaged. Spark's built-in ``median`` would hold
    all of a key's values in one task's memory.
    """
    count = F.col("count")
    below = F.col("below")
    size = F.col("size")
    ranked = order_groups(
        counts_df.select(*keys, value_col, count), keys, [value_col]
    ).with_place(count)
    middle_df = ranked.rows.filter((2 * below <= size) & (2 * (below + count) >= size))
    median = (F.min(value_col) + F.max(value_col)) / 2
    return middle_df.groupBy(*keys).agg(
        median.alias(output_col), F.max(size).alias("count")
    )
