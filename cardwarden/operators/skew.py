"""Salted joins that keep partitions balanced when join keys are skewed.

One corporate card can account for a third of all transactions, and so can its account, client and
passport. Hot keys are detected by sampling, and only those are salted. The sample affects
partitioning but never the join result.
"""

from collections import Counter
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwarden.operators.frames import union_by_name
from cardwarden.operators.sizing import (
    fits_broadcast,
    repartition_by_row_count,
    input_rows,
    materialize_if_large,
    single_task_row_limit,
    shuffle_partitions,
    num_sort_tasks,
)
from cardwarden.sources.scratch import materialize

# A hot key is divided into splits of about an eighth of a shuffle partition, each with about
# SAMPLES_PER_SPLIT sampled rows. The sample size thus scales with the cluster, not the data.
SPLITS_PER_PARTITION = 8
SAMPLES_PER_SPLIT = 16
# A key is hot if it fills half a partition, so there are at most two hot keys per partition.
HOT_KEY_SAMPLE_THRESHOLD = SPLITS_PER_PARTITION * SAMPLES_PER_SPLIT // 2


class Profile:
    """Lazily computed row count and key distribution of a table.

    A ``shared`` profile materializes its sample, so all joins and windows that use it share one
    count and one sampling pass.
    """

    def __init__(self, df: DataFrame, shared: bool = False):
        self.rows, self._shared = df, shared

    @classmethod
    def of(cls, table: "Measured") -> "Profile":
        return table if isinstance(table, cls) else cls(table)

    @cached_property
    def count(self) -> int:
        return self.rows.count()

    @cached_property
    def input_rows(self) -> float:
        return input_rows(self.rows)

    @cached_property
    def fits_one_task(self) -> bool:
        """Whether there are too few rows for any key to be hot."""
        limit = single_task_row_limit(self.rows)
        return self.input_rows <= limit or self.count <= limit

    @property
    def rows_to_split(self) -> int:
        """The row count to distribute across tasks; zero, with no extra count, if one suffices."""
        return 0 if self.fits_one_task else self.count

    @cached_property
    def sample(self) -> "Profile":
        """A uniform sample with about ``SAMPLES_PER_SPLIT`` rows per split of the table."""
        sample_size = (
            shuffle_partitions(self.rows) * SPLITS_PER_PARTITION * SAMPLES_PER_SPLIT
        )
        sample_df = self.rows.sample(
            fraction=sample_size / max(self.count, sample_size), seed=0
        )
        sample = Profile(materialize(sample_df) if self._shared else sample_df)
        sample.fits_one_task = True
        return sample

    def hot_keys(self, keys: Sequence[str]) -> dict[int, int]:
        """Map each hot key's hash to its number of splits, most frequent key first."""
        if self.fits_one_task:
            return {}
        counts_df = self.sample.rows.groupBy(F.xxhash64(*keys)).count()
        hot_counts = Counter(
            dict(counts_df.filter(F.col("count") >= HOT_KEY_SAMPLE_THRESHOLD).collect())
        )
        return {
            key_hash: count // SAMPLES_PER_SPLIT
            for key_hash, count in hot_counts.most_common()
        }


# A DataFrame or its existing profile.
Measured = DataFrame | Profile


def planning_sample(df: DataFrame) -> DataFrame:
    """Return the profile sample of a table that is profiled only once."""
    return Profile(df).sample.rows


class SaltingPlan:
    """A plan for salting a large table's hot keys, computed once and reused across joins."""

    def __init__(self, table: Measured, keys: Sequence[str]):
        profile = Profile.of(table)
        self.keys = list(keys)
        self.pieces = profile.hot_keys(keys)
        self.count = profile.rows_to_split

    def join(
        self,
        df: DataFrame,
        lookup_df: DataFrame,
        how: str = "inner",
        where: Column | None = None,
    ) -> DataFrame:
        """Join after salting each hot key's rows and replicating its lookup rows for every salt.

        The salt is derived from a row's first non-key column and its input partition. This spreads
        duplicate rows too, and a retried task assigns every row the same salt as before.
        """
        if not self.pieces:
            return _join(self._bounded(df, self.keys), lookup_df, self.keys, how, where)
        key_hash = F.xxhash64(*self.keys)
        splits_by_hash = F.map_from_arrays(
            F.lit(list(self.pieces)), F.lit(list(self.pieces.values()))
        )
        num_splits = F.when(
            key_hash.isin(*self.pieces), splits_by_hash[key_hash]
        ).otherwise(1)
        non_key_cols = [name for name in df.columns if name not in self.keys]
        salt = F.hash(F.spark_partition_id(), *non_key_cols[:1])
        salted_df = df.withColumn("_piece", F.pmod(salt, num_splits))
        replicated_df = lookup_df.withColumn(
            "_piece", F.explode(F.sequence(F.lit(0), num_splits - 1))
        )
        join_keys = [*self.keys, "_piece"]
        return _join(
            self._bounded(salted_df, join_keys), replicated_df, join_keys, how, where
        ).drop("_piece")

    def _bounded(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Repartition if the session has too few shuffle partitions for the row count."""
        if num_sort_tasks(self.count) <= shuffle_partitions(df):
            return df
        return repartition_by_row_count(df, self.count, *keys)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    where: Column | None = None,
    measured_on: Measured | None = None,
) -> DataFrame:
    """Join a possibly skewed DataFrame to a lookup that has few rows per key.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``, and ``where`` is an additional
    join condition. A lookup within the broadcast threshold is left to Spark to broadcast;
    otherwise both sides are shuffled, with hot keys salted. ``measured_on`` is a table with
    the same key distribution that is cheaper to read than ``df``.
    """
    profile = Profile.of(df if measured_on is None else measured_on)
    if profile.input_rows <= single_task_row_limit(df) or fits_broadcast(lookup_df):
        return _join(df, lookup_df, keys, how, where)
    return SaltingPlan(profile, keys).join(df, lookup_df, how, where)


def left_join_skewed_right(
    left_df: DataFrame, right_df: DataFrame, key: str
) -> DataFrame:
    """Left join to a skewed right side, which adaptive execution cannot split."""
    left_df = materialize_if_large(left_df)
    non_null_df = left_df.filter(F.col(key).isNotNull())
    return union_by_name(
        [
            left_df.filter(F.col(key).isNull()),
            non_null_df.join(right_df.select(key).distinct(), key, "left_anti"),
            salted_join(right_df, non_null_df, [key]),
        ]
    )


def _join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str,
    where: Column | None,
) -> DataFrame:
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    conditions = [F.col(key) == F.col(alias) for key, alias in key_aliases.items()]
    if where is not None:
        conditions.append(where)
    return df.join(lookup_df.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )
