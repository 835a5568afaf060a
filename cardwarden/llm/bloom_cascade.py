"""Exact set membership from a cascade of Bloom filters (Larisch et al., 2017).

The first filter holds the member keys. The second holds the false positives of the first, the
third the member keys that the second accepts, and so on until no false positives remain.
Lookups are then exact for every key in the universe that the cascade was built over.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil, log, log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwarden.llm.columns import constant_array
from cardwarden.sources.scratch import materialize, short_lived_scratch

# Enough per member key for any cascade: with 2**64 non-members, the first filter needs 12 bytes.
BYTES_PER_KEY = 16


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter stored as 64-bit ``words``, using ``probes`` hash functions per key."""

    seed: int
    probes: int
    words: Sequence[int]

    @classmethod
    def of(cls, df: DataFrame, seed: int, probes: int, num_words: int) -> "BloomFilter":
        """Build a filter of ``num_words`` words from the ``key`` column."""
        probes_df = df.select(
            "key", F.explode(F.sequence(F.lit(1), F.lit(probes))).alias("probe")
        )
        word_idx, mask = _place(F.col("key"), F.col("probe"), seed, num_words)
        words = [0] * num_words
        for i, bits in probes_df.groupBy(word_idx).agg(F.bit_or(mask)).collect():
            words[i] = bits
        return cls(seed, probes, words)

    def accepts(self, key: Column) -> Column:
        """Test membership, with no false negatives and about 1 in ``2 ** probes`` false hits."""

        def is_bit_set(probe: Column) -> Column:
            word_idx, mask = _place(key, probe, self.seed, len(self.words))
            return (
                F.get(constant_array(self.words, "long"), word_idx).bitwiseAND(mask)
                != 0
            )

        return F.forall(F.sequence(F.lit(1), F.lit(self.probes)), is_bit_set)


@dataclass(frozen=True)
class BloomCascade:
    """A sequence of Bloom filters whose levels alternately hold members and non-members."""

    levels: Sequence[BloomFilter]

    @classmethod
    def of(
        cls, members_df: DataFrame, universe_df: DataFrame, max_bytes: int
    ) -> "BloomCascade":
        """Build a cascade separating the keys of ``members_df`` from the rest of ``universe_df``.

        Both need a non-null ``key`` column. Members must be distinct; the universe may contain
        duplicates and members. It is scanned twice, and only keys that pass the first filter are
        shuffled. That filter yields about one false positive per member, so the cascade grows
        linearly with the members but only logarithmically with the universe. The cascade is sent
        to every task, so ``ValueError`` is raised if it would exceed ``max_bytes``.
        """
        levels = []
        level_df = members_df
        num_keys = members_df.count()
        universe_size = universe_df.agg(F.approx_count_distinct("key")).first()[0]
        with short_lived_scratch(members_df.sparkSession):
            while num_keys:
                probes = max(ceil(log2(max(universe_size, 1) / num_keys)), 3)
                num_words = ceil(num_keys * probes / log(2) / 64)
                if (
                    8 * (num_words + sum(len(level.words) for level in levels))
                    > max_bytes
                ):
                    raise ValueError(
                        f"the list needs a cascade of over {max_bytes} bytes"
                    )
                levels.append(BloomFilter.of(level_df, len(levels), probes, num_words))
                accepted_df = universe_df.filter(levels[-1].accepts(F.col("key")))
                level_df, universe_df, universe_size = (
                    materialize(_exclude_keys(accepted_df, level_df)),
                    level_df,
                    num_keys,
                )
                num_keys = level_df.count()
        return cls(levels)

    def contains(self, key: Column) -> Column:
        """Test a key of the universe for membership, short-circuiting at the first rejection."""
        is_member = F.lit(False)
        for level in reversed(self.levels):
            is_member = level.accepts(key) & ~is_member
        return is_member


def _place(
    key: Column, probe: Column, seed: int, num_words: int
) -> tuple[Column, Column]:
    """Return the word index and bit mask for one probe of a key."""
    word_idx = F.pmod(F.xxhash64(F.lit(seed), probe, key), F.lit(num_words)).cast("int")
    bit_idx = F.pmod(F.xxhash64(F.lit(seed), -probe, key), F.lit(64)).cast("int")
    return word_idx, F.call_function("shiftleft", F.lit(1).cast("long"), bit_idx)


def _exclude_keys(keys_df: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Return the distinct non-excluded keys. Map-side aggregation shuffles each once per task."""
    flagged_df = keys_df.select("key", F.lit(True).alias("stays"))
    by_key = flagged_df.union(excluded_df.select("key", F.lit(False))).groupBy("key")
    return by_key.agg(F.every("stays").alias("stays")).filter("stays").select("key")
