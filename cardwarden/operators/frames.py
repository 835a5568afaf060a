"""General-purpose DataFrame helpers."""

from collections.abc import Iterable, Sequence
from datetime import MINYEAR, date
from functools import reduce
from operator import and_

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Bloom filter size in 64-bit words: enough for ten million keys at a 1% false positive rate.
BLOOM_FILTER_WORDS = 2**21


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame that has size statistics and needs no Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def nulls_last_key(*columns: str) -> Column:
    """Build a composite sort key that orders by each column in turn, with nulls last."""
    fields = (part for name in columns for part in (F.isnull(name), F.col(name)))
    return F.struct(*(field.alias(f"_{index}") for index, field in enumerate(fields)))


def top_row_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key, sorted by ``order`` descending with nulls last.

    Spark also applies the ``row_number`` limit before the shuffle, so each task emits one row per
    key, which prevents skew. Sorting by the hash first avoids most string comparisons.
    """
    window = Window.partitionBy(F.xxhash64(*keys), *keys).orderBy(*map(F.desc, order))
    ranked = df.withColumn("_rank", F.row_number().over(window))
    return ranked.where(F.col("_rank") == 1).drop("_rank")


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter ``df`` to the keys in ``keys_df``, including null, allowing some false positives.

    The keys are broadcast as a Bloom filter, so ``df`` is scanned but not shuffled. The filter
    is capped at ``BLOOM_FILTER_WORDS`` rows: more keys only raise the false positive rate.
    """
    key_hash = F.xxhash64(*keys)
    one = F.lit(1).cast("bigint")
    word_index = F.pmod(key_hash, F.lit(BLOOM_FILTER_WORDS))
    bit_positions = (
        F.shiftright(key_hash, shift).cast("int") for shift in (40, 46, 52, 58)
    )
    bits = (F.call_function("shiftleft", one, position) for position in bit_positions)
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    bloom_filter = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(mask) == mask
    )
    return df.join(F.broadcast(bloom_filter), might_contain, "left_semi")


def drop_existing_keys(
    df: DataFrame, existing_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Drop rows whose keys are in ``existing_df`` (null-safe). ``df`` must have unique keys.

    Regardless of input size, existing keys are shuffled only if :func:`prefilter_by_keys` keeps them.
    """
    join_condition = reduce(
        and_, (F.col(key).eqNullSafe(F.col(f"_known_{key}")) for key in keys)
    )
    existing_keys = prefilter_by_keys(existing_df.select(*keys), df, keys).toDF(
        *(f"_known_{key}" for key in keys)
    )
    return df.join(existing_keys.distinct(), join_condition, "left_anti")


def collect_distinct_days(df: DataFrame, day: Column) -> list[date]:
    """Collect the sorted distinct days. The date range, not the row count, bounds the result."""
    days = df.select(day.alias("day")).where(F.year("day") >= MINYEAR).distinct()
    return sorted(row.day for row in days.collect())
