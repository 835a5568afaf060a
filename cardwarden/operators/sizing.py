"""Estimate DataFrame sizes in bytes and rows, and decide when to materialize.

The library never uses broadcast hints. It only makes size statistics available, so that Spark
broadcasts tables within the session's threshold and shuffles the rest.
"""

from contextlib import closing
from functools import lru_cache
from math import ceil, inf

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwarden.sources.scratch import materialize

# The longest IN list that all common databases accept.
MAX_IN_FILTER_KEYS = 1000
# A task sorts or groups this many rows within a few hundred megabytes.
ROWS_PER_SORT = 500_000

# Converts the broadcast threshold to a row count: about a million with Spark's default.
_BYTES_PER_ROW = 10
# Above this many files, a Spark job is better than reading footers on the driver.
_MAX_DIRECT_FOOTER_READS = 64


def has_small_inputs(df: DataFrame) -> bool:
    """Return whether the combined inputs of ``df`` fit within the broadcast threshold.

    Such inputs are cheap to reread. They may still have many rows, as repeated values compress well.
    """
    return sum(
        leaf.stats().sizeInBytes() for leaf in _plan_leaves(df)
    ) <= _broadcast_threshold(df)


def input_rows(df: DataFrame) -> float:
    """Return the total input row count of ``df``, or infinity if counting would need a job."""
    count, threshold = 0, _broadcast_threshold(df)
    for leaf in _plan_leaves(df):
        size = leaf.stats().sizeInBytes()
        node_name = leaf.nodeName()
        if size > threshold:
            return inf
        if node_name == "LocalRelation":
            count += leaf.data().size()
        elif node_name == "LogicalRelation" and leaf.relation().toString() == "parquet":
            files = leaf.relation().inputFiles()
            if len(files) > _MAX_DIRECT_FOOTER_READS:
                return inf
            count += _count_parquet_rows(df.sparkSession, tuple(files), size)
        elif leaf.maxRows().isDefined():
            count += leaf.maxRows().get()
        else:
            return inf
    return count


def single_task_row_limit(df: DataFrame) -> int:
    """Return the most rows not worth splitting, even for one key; <= 0 if broadcasts are off."""
    return _broadcast_threshold(df) // _BYTES_PER_ROW


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` itself is within the broadcast threshold."""
    return _estimate_size_bytes(df) <= _broadcast_threshold(df)


def hint_hash_join_if_small(lookup_df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join if each partition is small, to avoid sorting the other side.

    A hash table can't spill, so the lookup's keys must be known to be evenly distributed.
    """
    threshold = _broadcast_threshold(lookup_df)
    use_hash_join = (
        threshold
        < _estimate_size_bytes(lookup_df)
        <= threshold * shuffle_partitions(lookup_df)
    )
    return lookup_df.hint("shuffle_hash") if use_hash_join else lookup_df


def materialize_if_large(df: DataFrame) -> DataFrame:
    """Materialize a reused DataFrame unless its inputs are small enough to recompute it."""
    return df if has_small_inputs(df) else materialize(df)


def materialize_lookup_for(facts_df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Materialize a derived lookup before a join with facts, unless both have small inputs.

    Spark can't estimate the size of a join's result. Once materialized, the size is known, so a
    lookup that turns out small is broadcast without first shuffling the facts.
    """
    return (
        lookup_df
        if has_small_inputs(facts_df) and has_small_inputs(lookup_df)
        else materialize(lookup_df)
    )


def filter_by_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Semi join on ``key``. With few keys, use an IN filter so a database can use its index."""
    if not has_small_inputs(df):
        keys = [row[key] for row in keys_df.select(key).take(MAX_IN_FILTER_KEYS + 1)]
        if len(keys) <= MAX_IN_FILTER_KEYS:
            return df.filter(F.col(key).isin(keys))
    return df.join(keys_df, key, "left_semi")


def shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the session of ``df``."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def num_sort_tasks(row_count: int) -> int:
    """Return the number of tasks needed to sort ``row_count`` rows in memory."""
    return ceil(row_count / ROWS_PER_SORT)


def repartition_by_row_count(df: DataFrame, row_count: int, *keys: str) -> DataFrame:
    """Repartition by ``keys``, scaling the partition count with the approximate ``row_count``.

    Adaptive execution never raises the session's partition count, and it coalesces by compressed
    size, which for narrow rows is a small fraction of the memory needed to sort them.
    """
    if (num_tasks := num_sort_tasks(row_count)) <= 1:
        return df.repartition(*keys)
    return df.repartition(max(num_tasks, shuffle_partitions(df)), *keys)


def _plan_leaves(df: DataFrame) -> list:
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return [leaves.apply(index) for index in range(leaves.size())]


@lru_cache(maxsize=1024)
def _count_parquet_rows(spark: SparkSession, files: tuple[str, ...], size: int) -> int:
    """Sum Parquet footer row counts. ``size`` only invalidates the cache for rewritten files."""
    jvm = spark._jvm
    hadoop_conf = spark._jsc.hadoopConfiguration()
    path_cls = getattr(jvm, "org.apache.hadoop.fs.Path")
    uri_cls = getattr(jvm, "java.net.URI")
    to_input_file = getattr(
        jvm, "org.apache.parquet.hadoop.util.HadoopInputFile"
    ).fromPath
    open_reader = getattr(jvm, "org.apache.parquet.hadoop.ParquetFileReader").open
    count = 0
    for file in files:
        with closing(
            open_reader(to_input_file(path_cls(uri_cls(file)), hadoop_conf))
        ) as reader:
            count += reader.getRecordCount()
    return count


def _estimate_size_bytes(df: DataFrame) -> int:
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def _broadcast_threshold(df: DataFrame) -> int:
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
