"""Split an ordered corpus into contiguous shards of nearly equal size.

A row's shard depends on the cumulative bytes before it. To compute that without a single-task sort,
rows are range-partitioned on sampled keys. Only per-range totals are collected, a few per shuffle
partition, and each range's running sum starts at its own offset. The full rows are shuffled once.
"""

from collections import Counter
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from cardwarden.llm.columns import wrap_rows, constant_array, unwrap_rows
from cardwarden.operators.skew import SAMPLES_PER_SPLIT, planning_sample
from cardwarden.sources.scratch import materialize, short_lived_scratch


def text_size_bytes() -> Column:
    """Return the UTF-8 byte length of ``text`` (0 if null), plus one byte for a separator."""
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1


def assign_shards(
    df: DataFrame, num_shards: int, size: Column, order_by: Sequence[Column]
) -> DataFrame:
    """Add a zero-based ``shard`` and ``slot``, the row's consecutive position within the shard.

    Rows are sorted by ``order_by``, nulls last, and their total ``size`` is split into equal
    intervals. A row is assigned to the interval containing its midpoint, so no shard deviates from
    the mean by more than the largest row; a shard may be empty. Sizes below 1, or null, count as 1.

    Ties are broken by size. Rows that still tie, such as duplicates, get consecutive positions and
    are sorted in a single task, so end ``order_by`` with an id. ``df`` is read twice and must not
    change between reads. Input columns are preserved, except that existing ``shard`` and ``slot``
    columns are replaced. Empty input gives empty output.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    size = F.greatest(size.cast("long"), F.lit(1))
    fields = [
        *(part for column in order_by for part in (column.isNull(), column)),
        size,
    ]
    sort_key = F.struct(*(field.alias(f"_{i}") for i, field in enumerate(fields)))
    keyed_df = wrap_rows(df, key=sort_key, size=size)

    with short_lived_scratch(df.sparkSession):
        sizes_df = materialize(keyed_df.drop("row"))
        range_offsets = _RangeOffsets(sizes_df, num_shards)
        shard_offsets = constant_array(
            [0, *accumulate(range_offsets.rows_per_shard(sizes_df))], "long"
        )
    sharded_df = range_offsets.place(keyed_df)
    return unwrap_rows(
        sharded_df,
        shard=F.col("shard"),
        slot=F.col("place") - F.get(shard_offsets, "shard"),
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write Parquet partitioned by shard to a new ``path``, with each file sorted by slot."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


class _RangeOffsets:
    """Contiguous sort key ranges, with the starting byte and row offset of each."""

    def __init__(self, sizes_df: DataFrame, num_shards: int):
        self._shards = num_shards
        self._range = _range_index(planning_sample(sizes_df))
        range_stats = (
            sizes_df.groupBy(self._range).agg(F.sum("size"), F.count("*")).collect()
        )
        totals = {range_id: (size, count) for range_id, size, count in range_stats}
        ordered_totals = [
            totals.get(range_id, (0, 0))
            for range_id in range(max(totals, default=0) + 1)
        ]
        self._bytes, self._rows = (
            [0, *accumulate(column)] for column in zip(*ordered_totals)
        )

    def place(self, df: DataFrame) -> DataFrame:
        """Add each row's ``shard`` and ``place``, its position in the global sort order."""
        range_window = Window.partitionBy("range").orderBy("key")
        cumulative_window = range_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        byte_offset = F.get(constant_array(self._bytes, "long"), "range")
        row_offset = F.get(constant_array(self._rows, "long"), "range")
        doubled_midpoint = 2 * (
            byte_offset + F.sum("size").over(cumulative_window)
        ) - F.col("size")
        scaled = doubled_midpoint.cast("decimal(20, 0)") * self._shards
        shard = F.call_function("div", scaled, F.lit(max(2 * self._bytes[-1], 1))).cast(
            "int"
        )
        position = row_offset + F.row_number().over(range_window) - 1
        return df.withColumn("range", self._range).withColumns(
            {"shard": shard, "place": position}
        )

    def rows_per_shard(self, sizes_df: DataFrame) -> list[int]:
        """Count the rows in each shard, sorting only the few ranges that cross a shard boundary."""
        start_shards = [
            offset * self._shards // max(self._bytes[-1], 1) for offset in self._bytes
        ]
        crosses_boundary = [
            first != last for first, last in zip(start_shards, start_shards[1:])
        ]
        boundary_df = sizes_df.filter(
            F.get(constant_array(crosses_boundary, "boolean"), self._range)
        )
        counts = Counter(
            dict(self.place(boundary_df).groupBy("shard").count().collect())
        )
        for range_id, shard in enumerate(start_shards[:-1]):
            if not crosses_boundary[range_id]:
                counts[shard] += self._rows[range_id + 1] - self._rows[range_id]
        return [counts[shard] for shard in range(self._shards)]


def _range_index(sample: DataFrame) -> Column:
    """Return the range index of ``key``: the count of sampled bounds below it, by binary search."""
    sorted_keys = F.sort_array(F.collect_list("key"))
    split_keys = F.filter(sorted_keys, lambda _, i: (i + 1) % SAMPLES_PER_SPLIT == 0)
    num_bounds, bounds_json = sample.agg(
        F.size(split_keys), F.to_json(split_keys)
    ).first()
    bounds = F.from_json(F.lit(bounds_json), ArrayType(sample.schema["key"].dataType))
    steps = constant_array(
        [2**power for power in reversed(range(num_bounds.bit_length()))], "int"
    )

    def advance(index: Column, step: Column) -> Column:
        is_above_bound = F.get(bounds, index + step - 1) < F.col("key")
        return F.when(is_above_bound, index + step).otherwise(index)

    return F.aggregate(steps, F.lit(0), advance)
