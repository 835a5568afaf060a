"""Handle exact duplicates of (``doc_id``, ``text``), which hash partitioning can't spread out.

Comparisons are null-safe. Duplicate ids are detected first, and only the rows with those ids are
grouped by text, using map-side partial aggregation.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwarden.operators.sizing import shuffle_partitions
from cardwarden.sources.scratch import materialize

_COPIES_PER_CHUNK = 4096


def deduplicate_rows(df: DataFrame) -> DataFrame:
    """Return the distinct (``doc_id``, ``text``) rows."""
    unique_df, counts_df = _split_by_id_uniqueness(df)
    return unique_df.union(counts_df.drop("count"))


def with_copy_index(df: DataFrame) -> DataFrame:
    """Add a zero-based ``copy`` index that numbers identical rows, regardless of input order."""
    unique_df, counts_df = _split_by_id_uniqueness(df)
    chunk_start = F.col("first")
    count = F.col("count")
    chunk_size = F.lit(_COPIES_PER_CHUNK)
    chunk_df = counts_df.withColumn(
        "first", F.explode(F.sequence(F.lit(0), count - 1, chunk_size))
    )
    shuffled_df = chunk_df.repartition(
        shuffle_partitions(df), "doc_id", "text", "first"
    )
    index = F.explode(
        F.sequence(chunk_start, F.least(chunk_start + chunk_size, count) - 1)
    )
    return unique_df.withColumn("copy", F.lit(0)).union(
        shuffled_df.select("doc_id", "text", index)
    )


def _split_by_id_uniqueness(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the rows with a unique id, and the remaining rows deduplicated with a ``count``."""
    df, key = df.select("doc_id", "text"), F.xxhash64("doc_id")
    dup_keys_df = materialize(
        df.groupBy(key.alias("key")).count().filter("count > 1").select("key")
    )
    if dup_keys_df.isEmpty():
        # Spark optimizes away a join with a relation that it knows is empty.
        dup_keys_df = dup_keys_df.limit(0)
    unique_df, dup_df = (
        df.join(dup_keys_df, key == F.col("key"), how) for how in ("anti", "semi")
    )
    return unique_df, dup_df.groupBy("doc_id", "text").count()
