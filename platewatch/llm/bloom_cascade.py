"""A cascade of Bloom filters: exact membership within a known universe of keys, as a plain column expression.

The first level holds the member keys, the second holds the first level's false positives among the non-members, the
third holds the second level's false positives among the members, and so on until a level has no false positives.

Based on Larisch et al., "CRLite: a scalable system for pushing all TLS revocations to all browsers", 2017.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    col,
    explode,
    expr,
    forall,
    getbit,
    lit,
    pmod,
    sequence,
    shiftright,
    split,
    xxhash64,
)

from platewatch.llm.documents import bind
from platewatch.llm.workspace import Workspace

# Target ratio of the keys a level holds to the false positives it passes to the next level.
SHRINK_FACTOR = 64


@dataclass(frozen=True)
class BloomFilter:
    """One level's bit array, stored as 64-bit ``words``. ``salt`` keeps false positives independent across levels."""

    words: Sequence[int]
    hashes: int
    salt: int

    @classmethod
    def build(
        cls, keys: DataFrame, num_keys: int, error_rate: float, salt: int
    ) -> "BloomFilter":
        """Build a filter over ``num_keys`` values of ``key`` on the executors, collecting only the final words."""
        num_hashes = max(math.ceil(-math.log2(error_rate)), 1)
        num_words = math.ceil(num_keys * num_hashes / math.log(2) / 64)
        probes = keys.select(
            "key", explode(sequence(lit(1), lit(num_hashes))).alias("probe")
        )
        bits = probes.select(
            _bit_position(col("key"), col("probe"), num_words, salt).alias("bit")
        )
        mask = expr("shiftleft(1L, int(bit % 64))")
        words_by_index = dict(
            bits.groupBy(shiftright("bit", 6)).agg(bit_or(mask)).collect()
        )
        return cls(
            [words_by_index.get(index, 0) for index in range(num_words)],
            num_hashes,
            salt,
        )

    def might_contain(self, key: Column) -> Column:
        """Return true for every key that was added, with occasional false positives."""
        # A single string literal needs only one JVM call, and Spark constant-folds it into an array.
        words = split(lit(",".join(map(str, self.words))), ",").cast("array<bigint>")

        def is_set(probe: Column) -> Column:
            position = _bit_position(key, probe, len(self.words), self.salt)
            return bind(
                position, lambda bit: getbit(words[shiftright(bit, 6)], bit % 64) == 1
            )

        return forall(sequence(lit(1), lit(self.hashes)), is_set)


@dataclass(frozen=True)
class BloomCascade:
    """Bloom filter levels that test membership exactly, but only for keys in the universe they were built from."""

    levels: Sequence[BloomFilter]

    @classmethod
    def build(
        cls, members: DataFrame, universe: DataFrame, shrink: float = SHRINK_FACTOR
    ) -> "BloomCascade":
        """Build a cascade from two DataFrames with a non-null ``key`` column, which may contain duplicates.

        The universe is scanned twice but never shuffled. The levels use about 1.5 * log2(shrink * universe / members)
        bits per member: at most 8 bytes, even with a trillion non-members. Callers must limit the number of members.
        """
        levels = []
        with Workspace(members.sparkSession, "cascade") as scratch:
            included = scratch.keep(members.select("key").distinct())
            included_count, excluded, excluded_count = (
                included.count(),
                universe,
                universe.agg(approx_count_distinct("key")).first()[0],
            )
            while included_count:
                level = BloomFilter.build(
                    included,
                    included_count,
                    included_count / max(excluded_count, included_count) / shrink,
                    salt=len(levels),
                )
                matches = (
                    excluded.where(level.might_contain(col("key")))
                    .select("key")
                    .distinct()
                )
                false_positives = scratch.keep(
                    matches if levels else matches.join(included, "key", "left_anti")
                )
                levels.append(level)
                included, included_count, excluded, excluded_count = (
                    false_positives,
                    false_positives.count(),
                    included,
                    included_count,
                )
        return cls(levels)

    def contains(self, key: Column) -> Column:
        """Return whether a key from the universe is a member. Each consecutive matching level inverts the result."""
        is_member = lit(False)
        for level in reversed(self.levels):
            is_member = level.might_contain(key) & ~is_member
        return is_member


def _bit_position(key: Column, probe: Column, num_words: int, salt: int) -> Column:
    return pmod(xxhash64(lit(salt), probe, key), lit(64 * num_words))
