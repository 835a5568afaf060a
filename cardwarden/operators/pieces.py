"""Range-partition hot groups into buckets so that multiple tasks can sort one group.

Split points are sampled rows. They affect only how balanced the buckets are: bucket indices are
always non-decreasing in sort order.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from cardwarden.operators.frames import nulls_last_key
from cardwarden.operators.skew import HOT_KEY_SAMPLE_THRESHOLD, SAMPLES_PER_SPLIT


@dataclass(frozen=True)
class SplitPoints:
    """Range boundaries on ``columns`` for the groups whose hash of ``keys`` is in ``hot``.

    ``positions`` holds the split points in ascending order, as JSON since ``lit`` rejects structs.
    """

    keys: Sequence[str]
    hot: list[int]
    columns: Sequence[str]
    positions: list[str]

    def number(self, df: DataFrame) -> DataFrame:
        """Add ``_hot`` and, for hot groups, ``_piece``: the number of split points before the row.

        Uses a binary search with one projection per step, which supports Spark codegen. A loop in
        a higher-order function would be interpreted and cost more than the sort that follows.
        """
        key_hash = F.xxhash64(*self.keys)
        is_hot = F.col("_hot")
        bucket = F.col("_piece")
        position = F.struct(
            key_hash.alias("group"), nulls_last_key(*self.columns).alias("place")
        )
        df = df.withColumn("_hot", key_hash.isin(self.hot)).withColumns(
            {"_position": F.when(is_hot, position), "_piece": F.when(is_hot, 0)}
        )
        array_type = ArrayType(df.schema["_position"].dataType)
        for power in reversed(range(len(self.positions).bit_length())):
            pivots_json = ",".join(self.positions[2**power - 1 :: 2 ** (power + 1)])
            pivot = F.get(F.from_json(F.lit(f"[{pivots_json}]"), array_type), bucket)
            in_upper_half = F.when(pivot < F.col("_position"), 1).otherwise(0)
            df = df.withColumn("_piece", 2 * bucket + in_upper_half)
        return df.drop("_position")


def find_split_points(
    sample: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> SplitPoints | None:
    """Find split points for groups sorted by ``order``, nulls last; ``None`` if no group is hot.

    ``sample`` is a planning sample, which limits the split points to a few per shuffle partition.
    They use the shortest prefix of ``order`` that distinguishes them, usually just one column.
    """
    sorted_samples = F.sort_array(F.collect_list(nulls_last_key(*order))).alias("seen")
    groups = sample.groupBy(F.xxhash64(*keys).alias("group")).agg(sorted_samples)
    boundaries = F.filter("seen", lambda _, index: (index + 1) % SAMPLES_PER_SPLIT == 0)
    boundaries_json = F.to_json(boundaries, {"ignoreNullFields": "false"})
    hot_groups = sorted(
        groups.filter(F.size("seen") >= HOT_KEY_SAMPLE_THRESHOLD)
        .select("group", boundaries_json)
        .collect()
    )
    if not hot_groups:
        return None

    split_points = [
        (key_hash, list(sort_key.items()))
        for key_hash, sort_keys_json in hot_groups
        for sort_key in json.loads(sort_keys_json)
    ]
    for prefix_len in range(1, len(order) + 1):
        # ``nulls_last_key`` produces two fields per column.
        positions = [
            json.dumps({"group": key_hash, "place": dict(sort_key[: 2 * prefix_len])})
            for key_hash, sort_key in split_points
        ]
        if len(set(positions)) == len(positions):
            break
    return SplitPoints(
        keys, [key_hash for key_hash, _ in hot_groups], order[:prefix_len], positions
    )
