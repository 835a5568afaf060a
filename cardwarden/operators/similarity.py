"""Similarity self-join: find all string pairs within edit distance two, without a cross join.

Two lossless filters generate candidate pairs, which are then verified with ``levenshtein``.

* Segments (Li, Deng, Wang and Feng, 2011): if a string is split in three, two edits leave one
  segment intact and nearly in place. Cheap, but a frequent segment generates many candidates.
* Deletions (Bocek, Hunt and Stiller, 2007): similar strings become equal after deleting at most two
  characters from each. This needs a row per character, but produces few false positives.

The segment filter is used where it is selective, and the deletion filter handles the rest.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwarden.operators.frames import union_by_name
from cardwarden.operators.sizing import shuffle_partitions
from cardwarden.operators.skew import salted_join
from cardwarden.sources.scratch import materialize

MAX_EDITS = 2
_SEGMENTS = MAX_EDITS + 1
# If more strings than this share a segment, they all fall back to the deletion filter.
_CROWDED = 100

_TEXT_COLUMNS = ["block", "text", "odd_letters"]


def find_similar_pairs(df: DataFrame, block: str, text: str) -> DataFrame:
    """Return similar pairs within each ``block``, with ``text_a < text_b`` and ``distance``."""
    texts_df = _deduplicate_and_repartition(
        df.select(F.col(block).alias("block"), F.col(text).alias("text"))
    )
    texts_df = materialize(texts_df.withColumn("odd_letters", _char_parity_mask()))
    segments_df = _explode_keys(texts_df, _index_segment_keys())
    key_stats_df = materialize(
        segments_df.groupBy("key").agg((F.count("*") > _CROWDED).alias("crowded"))
    )
    hot_keys_df = key_stats_df.filter("crowded")
    probes_df = _explode_keys(texts_df, _probe_segment_keys())

    selective_dfs = (
        salted_join(side_df, hot_keys_df, ["key"], "left_anti")
        for side_df in (probes_df, segments_df)
    )
    fallback_df = salted_join(probes_df, hot_keys_df, ["key"], "left_semi").select(
        *_TEXT_COLUMNS
    )
    deletions_df = (
        _with_deletion_keys(_deduplicate_and_repartition(materialize(fallback_df)))
        .repartition("key")
        .distinct()
    )
    pairs_df = union_by_name(
        [
            _find_verified_pairs(*selective_dfs),
            _find_verified_pairs(deletions_df, deletions_df),
        ]
    )
    return pairs_df.distinct().withColumnRenamed("block", block)


def _deduplicate_and_repartition(texts_df: DataFrame) -> DataFrame:
    """Deduplicate and repartition, since Spark would coalesce this small but CPU-heavy input."""
    return texts_df.distinct().repartition(
        shuffle_partitions(texts_df), F.xxhash64("block", "text")
    )


def _char_parity_mask() -> Column:
    """Build a bitmask of characters with an odd count. An edit flips at most two bits."""
    characters = F.regexp_extract_all("text", F.lit("(?s)."), 0)
    one = F.lit(1).cast("bigint")

    def toggle_bit(mask: Column, character: Column) -> Column:
        return mask.bitwiseXOR(F.call_function("shiftleft", one, F.ascii(character)))

    return F.aggregate(characters, F.lit(0).cast("bigint"), toggle_bit)


def _segment_key(length: Column, segment_idx: int, shift: int) -> Column:
    """Hash the substring at a segment's position in a string of ``length``, offset by ``shift``."""
    start, stop = (
        (length * boundary / _SEGMENTS).cast("int")
        for boundary in (segment_idx, segment_idx + 1)
    )
    segment = F.substring("text", start + shift + 1, stop - start)
    in_bounds = (length >= 0) & (start + shift >= 0)
    return F.when(in_bounds, F.xxhash64("block", length, F.lit(segment_idx), segment))


def _index_segment_keys() -> list[Column]:
    return [
        _segment_key(F.length("text"), segment_idx, 0)
        for segment_idx in range(_SEGMENTS)
    ]


def _probe_segment_keys() -> list[Column]:
    """Return keys for all segments that a similar string of equal or shorter length could share.

    Some intact segment has at most ``segment_idx`` edits before it and the rest after it, which
    bounds its shift relative to either end.
    """
    return [
        _segment_key(F.length("text") - length_diff, segment_idx, shift)
        for length_diff in range(MAX_EDITS + 1)
        for segment_idx in range(_SEGMENTS)
        for shift in range(-segment_idx, segment_idx + 1)
        if abs(length_diff - shift) <= MAX_EDITS - segment_idx
    ]


def _explode_keys(texts_df: DataFrame, keys: list[Column]) -> DataFrame:
    exploded_df = texts_df.withColumn(
        "key", F.explode(F.array_distinct(F.array(*keys)))
    )
    return exploded_df.filter(F.isnotnull("key"))


def _with_deletion_keys(texts_df: DataFrame) -> DataFrame:
    """Emit a ``key`` for each relevant deletion of up to two characters from each string.

    Two edits can always be placed at the first and last mismatch, or adjacent at the first. The
    number of keys therefore depends on a string's divergence positions rather than its length.
    """
    first = F.col("first")
    last = F.col("last")
    length = F.length("text")

    # Positions just outside the string (-1 and length) mean no deletion.
    def delete_char(text: Column, position: Column) -> Column:
        return F.concat(F.left(text, position), F.substring(text, position + 2, length))

    df = _find_divergence_positions(texts_df).withColumn(
        "first", F.explode(F.array_append("firsts", -1))
    )
    df = df.withColumn(
        "last", F.explode(F.array_union("lasts", F.array(first + 1, length)))
    )
    variant = delete_char(delete_char(F.col("text"), last), first)
    return df.filter(first < last).select(
        *_TEXT_COLUMNS, F.xxhash64("block", variant).alias("key")
    )


def _find_divergence_positions(texts_df: DataFrame) -> DataFrame:
    """Find the positions where each string first and last differs from any other in its block."""
    prefix_len = F.col("passed")
    length = F.length("text")
    is_reversed = F.col("way") == 1
    directions = F.posexplode(F.array("text", F.reverse("text"))).alias("way", "read")
    positions = F.explode(F.sequence(F.lit(0), length))
    next_char = F.when(
        prefix_len < length, F.ascii(F.substring("read", prefix_len + 1, 1))
    ).otherwise(-1)
    prefixes_df = texts_df.select(*_TEXT_COLUMNS, directions).withColumn(
        "passed", positions
    )
    prefixes_df = prefixes_df.withColumn(
        "key", F.xxhash64("block", "way", F.left("read", prefix_len))
    )
    prefix_stats_df = prefixes_df.groupBy("key").agg(
        (F.min(next_char) < F.max(next_char)).alias("forks")
    )
    divergences_df = salted_join(
        prefixes_df, materialize(prefix_stats_df.filter("forks")), ["key"], "left_semi"
    )
    return divergences_df.groupBy(*_TEXT_COLUMNS).agg(
        F.collect_list(F.when(~is_reversed, prefix_len)).alias("firsts"),
        F.collect_list(F.when(is_reversed, length - 1 - prefix_len)).alias("lasts"),
    )


def _find_verified_pairs(probes_df: DataFrame, index_df: DataFrame) -> DataFrame:
    """Return pairs that share a key and are within ``MAX_EDITS`` of each other."""
    other_df = index_df.withColumnsRenamed(
        {name: f"other_{name}" for name in _TEXT_COLUMNS}
    )
    hamming_distance = F.bit_count(
        F.col("odd_letters").bitwiseXOR(F.col("other_odd_letters"))
    )
    is_candidate = (
        (hamming_distance <= 2 * MAX_EDITS)
        & (F.col("block") == F.col("other_block"))
        & (F.col("text") != F.col("other_text"))
    )
    distances_df = probes_df.join(other_df, "key").select(
        "block",
        F.least("text", "other_text").alias("text_a"),
        F.greatest("text", "other_text").alias("text_b"),
        F.when(is_candidate, F.levenshtein("text", "other_text", MAX_EDITS)).alias(
            "distance"
        ),
    )
    # ``levenshtein`` returns -1 when the distance exceeds its threshold.
    return distances_df.filter(F.col("distance") >= 0)
