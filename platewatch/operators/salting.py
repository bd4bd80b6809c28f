"""Hot key detection and salted joins for skewed data.

Adaptive query execution splits a skewed partition only when it is very large, and only in some plans. Salting has
neither limitation: a hot key's rows are distributed across many salt values, and the matching lookup row is
replicated for each salt.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from platewatch.files import Scratch
from platewatch.session import SEGMENT_ROWS, fits_broadcast, estimate_input_bytes

# The product of these limits caps the replicated rows. A key outside the top 1,024 has at most 1/1,024 of the rows.
MAX_HOT_KEYS = 1_024
MAX_SALTS = 4_096
# A key is hot if its rows would fill at least this many segments.
HOT_KEY_MIN_SEGMENTS = 8
# Rows sampled per segment. Fewer samples would make the size estimates too noisy.
SAMPLES_PER_SEGMENT = 4
# Approximate minimum size of a stored row, used to skip sampling on small tables.
_ROW_BYTES = 8

Join = Callable[[DataFrame, DataFrame, list[str], str], DataFrame]


@dataclass(frozen=True)
class HotKeys:
    """Estimated row counts for the hot values of ``keys``, indexed by the hash of each value."""

    keys: tuple[str, ...]
    sizes: Mapping[int, int]

    def is_hot(self) -> Column:
        """Return a predicate matching rows with a hot key. A hash collision only splits a non-hot key unnecessarily."""
        return xxhash64(*self.keys).isin(list(self.sizes))


_HOT_KEYS_CACHE: WeakKeyDictionary[DataFrame, dict[tuple, HotKeys]] = (
    WeakKeyDictionary()
)


def detect_hot_keys(rows: DataFrame, *keys: str) -> HotKeys:
    """Detect hot keys from a sample of ``rows``. The result is cached for the lifetime of the DataFrame."""
    cache = _HOT_KEYS_CACHE.setdefault(rows, {})
    cache_key = (keys, SEGMENT_ROWS.get(rows.sparkSession))
    if cache_key not in cache:
        cache[cache_key] = _sample_hot_keys(rows, *cache_key)
    return cache[cache_key]


def _sample_hot_keys(
    rows: DataFrame, keys: tuple[str, ...], segment_rows: int
) -> HotKeys:
    min_hot_rows = HOT_KEY_MIN_SEGMENTS * segment_rows
    if estimate_input_bytes(rows) < min_hot_rows * _ROW_BYTES:
        return HotKeys(keys, {})

    fraction = min(SAMPLES_PER_SEGMENT / segment_rows, 1.0)
    sampled_keys = rows.select(*keys).sample(fraction, seed=0)
    estimated_counts = sampled_keys.groupBy(xxhash64(*keys)).agg(
        ceil(count("*") / fraction).alias("size")
    )
    hot_key_counts = estimated_counts.where(col("size") >= min_hot_rows).orderBy(
        desc("size")
    )
    return HotKeys(keys, dict(hot_key_counts.take(MAX_HOT_KEYS)))


def equi_join(
    rows: DataFrame, table: DataFrame, keys: list[str], how: str
) -> DataFrame:
    """Perform a standard equi-join, in which null keys never match."""
    return rows.join(table, keys, how)


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str,
    row_id_col: str,
    like: DataFrame | None = None,
    join: Join = equi_join,
) -> DataFrame:
    """Join ``rows`` to a ``table`` with one row per key, salting on ``row_id_col``, which must vary within a key.

    Salting is skipped if ``table`` is small enough to broadcast. Otherwise this eagerly scans the join keys once to
    detect hot keys; if ``rows`` is expensive to compute, pass a cheaper DataFrame with a similar key distribution
    as ``like``. The detected keys affect only partitioning, never the result.
    """
    if (
        fits_broadcast(table)
        or not (
            hot_keys := detect_hot_keys(rows if like is None else like, *keys)
        ).sizes
    ):
        return join(rows, table, list(keys), how)

    num_segments = (
        max(hot_keys.sizes.values()) // SEGMENT_ROWS.get(rows.sparkSession) + 1
    )
    num_salts = when(hot_keys.is_hot(), min(num_segments, MAX_SALTS)).otherwise(1)
    salted_rows = rows.withColumn(
        "_salt", pmod(xxhash64(row_id_col), num_salts).cast("int")
    )
    replicated_table = table.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return join(salted_rows, replicated_table, [*keys, "_salt"], how).drop("_salt")


def split_matched_unmatched(
    rows: DataFrame,
    reference: DataFrame,
    key: str,
    row_id_col: str,
    scratch: Scratch | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` by whether ``key`` exists in ``reference``, which must have distinct keys. Null keys are dropped.

    If the reference keys are too large to broadcast and ``scratch`` is given, the unmatched keys are computed from
    the key column alone and materialized there. As long as they are few, the potentially wide rows are not shuffled.
    """
    rows, lookup_keys, join_types = (
        rows.dropna(subset=key),
        reference.select(key),
        ("left_semi", "left_anti"),
    )
    if scratch and not fits_broadcast(lookup_keys):
        lookup_keys, join_types = (
            scratch.keep(
                rows.select(key).distinct().join(lookup_keys, key, "left_anti")
            ),
            join_types[::-1],
        )
    matched, unmatched = (
        salted_join(rows, lookup_keys, [key], how, row_id_col) for how in join_types
    )
    return matched, unmatched
