"""Joining rows to the periods of their key that they fall in.

Most keys have a few periods, so a join by key that tests each of them is cheapest. For a key with
very many rows and very many periods that would test all pairs. The timeline of such a *crowded*
key is cut into slots of a few periods each, and the join is by key and slot.
"""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwarden.functions.times import timestamp_literal
from cardwarden.functions.versions import (
    PERIOD_COLUMNS,
    has_period,
    period_end_exclusive,
)
from cardwarden.operators.frames import union_by_name
from cardwarden.operators.running import order_groups
from cardwarden.operators.sizing import (
    fits_broadcast,
    hint_hash_join_if_small,
    input_rows,
    has_small_inputs,
)
from cardwarden.operators.skew import Measured, Profile, salted_join
from cardwarden.schemas import OPEN_END
from cardwarden.sources.scratch import materialize

# A key is crowded if it has more periods than this, and more pairs of a row and a period.
MANY_PERIODS = 256
MANY_PAIRS = 10_000_000
_ENDPOINTS_PER_SLOT = 32
# If the two sides' rows multiply to less than this, a key with a third of each side costs seconds,
# which doesn't pay for measuring on every run.
_MAX_DIRECT_JOIN_PAIRS = 2**32

# A period of the lookup side: its first second, its last, and the first one after it.
_BOUND_COLUMNS = ("_from", "_to", "_stop")
_ENDPOINT_COLUMNS = ("_from", "_stop")


class Timeline:
    """The periods of a ``key``, looked over once however many joins they serve."""

    def __init__(self, periods: DataFrame, key: str):
        # A stop that can't be null isn't worked out for every pair of an earlier join.
        bounds = *map(F.col, PERIOD_COLUMNS), F.coalesce(
            period_end_exclusive(), timestamp_literal(OPEN_END)
        )
        usable = periods.filter(has_period() & F.isnotnull(key))
        self.key = key
        self.lookup = usable.withColumns(dict(zip(_BOUND_COLUMNS, bounds))).drop(
            *PERIOD_COLUMNS
        )

    @cached_property
    def has_deep_keys(self) -> bool:
        """Whether some key has many periods. A lookup that will be read often is stored here."""
        if has_small_inputs(self.lookup) and not fits_broadcast(self.lookup):
            # A join of small tables: once stored, it is measured and broadcast as it is.
            self.lookup = materialize(self.lookup)
        if found := _keys_with_many_periods(self.lookup, self.key).count() > 0:
            self.lookup = materialize(self.lookup)
        return found


def has_few_periods_per_key(periods: DataFrame, key: str) -> bool:
    """Whether every key has few periods, which then holds for any selection of them too."""
    return _keys_with_many_periods(periods, key).isEmpty()


def join_as_of(
    rows: DataFrame,
    periods: DataFrame | Timeline,
    key: str,
    time: str,
    how: str = "inner",
    measured_on: Measured | None = None,
    where: Column | None = None,
) -> DataFrame:
    """Point-in-time join: each row with every period of its key that contains its ``time``.

    ``how`` is ``inner`` or ``left``; the other options are those of ``spread_join``.
    """
    timeline = periods if isinstance(periods, Timeline) else Timeline(periods, key)
    contains = (F.col("_from") <= F.col(time)) & (F.col(time) < F.col("_stop"))
    matches = contains if where is None else contains & where
    return _temporal_join(rows, [time], timeline, how, matches, measured_on).drop(
        *_BOUND_COLUMNS
    )


def intersect_periods(
    rows: DataFrame, lookup: DataFrame, key: str, measured_on: Measured | None = None
) -> DataFrame:
    """Pair the periods of one key that overlap; each pair holds for the time they share."""
    overlap = (F.col("effective_from") <= F.col("_to")) & (
        F.col("_from") <= F.col("effective_to")
    )
    rows = rows.filter(has_period())
    pairs = _temporal_join(
        rows, PERIOD_COLUMNS, Timeline(lookup, key), "inner", overlap, measured_on
    )
    shared = F.greatest("effective_from", "_from"), F.least("effective_to", "_to")
    return pairs.withColumns(dict(zip(PERIOD_COLUMNS, shared))).drop(*_BOUND_COLUMNS)


def _temporal_join(
    rows: DataFrame,
    times: Sequence[str],
    timeline: Timeline,
    how: str,
    matches: Column,
    measured_on: Measured | None,
) -> DataFrame:
    """``times`` names a row's one time, or its first and last."""
    key = timeline.key
    measured = Profile.of(rows if measured_on is None else measured_on)
    if measured.input_rows * input_rows(timeline.lookup) <= _MAX_DIRECT_JOIN_PAIRS:
        return salted_join(rows, timeline.lookup, [key], how, matches, measured)
    if not timeline.has_deep_keys:
        return salted_join(
            rows,
            hint_hash_join_if_small(timeline.lookup),
            [key],
            how,
            matches,
            measured,
        )

    lookup = timeline.lookup
    loads = (
        measured.rows.groupBy(key)
        .count()
        .join(_keys_with_many_periods(lookup, key), key)
    )
    crowded = materialize(
        loads.filter(F.col("count") > MANY_PAIRS / F.col("periods")).select(key)
    )
    if crowded.isEmpty():
        return salted_join(rows, lookup, [key], how, matches, measured)

    def part(which: str) -> tuple[DataFrame, DataFrame]:
        return (
            salted_join(rows, crowded, [key], which, measured_on=measured),
            salted_join(lookup, crowded, [key], which),
        )

    by_key = salted_join(*part("left_anti"), [key], how, matches, measured)
    by_slot = _binned_range_join(
        *map(materialize, part("left_semi")), times, key, how, matches
    )
    return union_by_name([by_key, by_slot.select(*by_key.columns)])


def _keys_with_many_periods(lookup: DataFrame, key: str) -> DataFrame:
    depths = lookup.groupBy(key).agg(F.count("*").alias("periods"))
    return depths.filter(F.col("periods") > MANY_PERIODS)


def _binned_range_join(
    rows: DataFrame,
    lookup: DataFrame,
    times: Sequence[str],
    key: str,
    how: str,
    matches: Column,
) -> DataFrame:
    """Both sides go to every slot they reach into; a pair counts in the first that they share."""
    timeline = union_by_name(
        [
            rows.select(key, F.explode(F.array(*times)).alias("_at")),
            lookup.select(
                key,
                F.explode(F.array(*_ENDPOINT_COLUMNS)).alias("_at"),
                F.lit(1).alias("_end"),
            ),
        ]
    )
    moments = timeline.groupBy(key, "_at").agg(F.count("_end").alias("_ends"))
    placed = order_groups(moments, [key], ["_at"]).with_place(F.col("_ends")).rows
    slots = materialize(
        placed.select(key, "_at", F.floor(F.col("below") / _ENDPOINTS_PER_SLOT))
    )

    def in_slots(side: DataFrame, ends: Sequence[str]) -> DataFrame:
        placed = side
        for end in ends:
            slot_of_end = slots.toDF(key, end, f"_slot_{end}")
            placed = salted_join(
                placed, slot_of_end, [key, end], "left", measured_on=side
            )
        reached = F.sequence(f"_slot_{ends[0]}", f"_slot_{ends[-1]}")
        return materialize(placed.withColumn("_slot", F.explode_outer(reached)))

    is_first_shared = F.col("_slot") == F.greatest(
        f"_slot_{times[0]}", f"_slot_{_ENDPOINT_COLUMNS[0]}"
    )
    sides = in_slots(rows, times), in_slots(lookup, _ENDPOINT_COLUMNS)
    return salted_join(*sides, [key, "_slot"], how, matches & is_first_shared)
