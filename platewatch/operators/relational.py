"""Relational helpers that preserve parallelism under key skew."""

from collections.abc import Iterable, Sequence
from functools import reduce
from heapq import nlargest
from itertools import accumulate, chain
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    monotonically_increasing_id,
    shiftright,
)
from pyspark.sql.types import StructType

from platewatch.files import Scratch
from platewatch.session import fits_broadcast, estimate_input_bytes

# Spark reads files below this size with only a few tasks, although much smaller chunks of text justify a task each.
_SMALL_INPUT_BYTES = 16 * 2**20
_TEXT_BYTES_PER_TASK = 256 * 2**10
# monotonically_increasing_id stores the row index in this many low bits and the partition ID in the upper bits.
_TASK_ROW_BITS = 33
# Limits on the number of buckets that summarize a batch's keys, and on the ranges those buckets are merged into.
_MAX_CELLS, _MAX_RANGES = 4_096, 32


def repartition_if_small(rows: DataFrame, key: str) -> DataFrame:
    """Repartition a small input that is expensive to parse across cores. Large inputs already have enough splits."""
    input_bytes = estimate_input_bytes(rows)
    num_partitions = min(
        input_bytes // _TEXT_BYTES_PER_TASK,
        rows.sparkSession.sparkContext.defaultParallelism,
    )
    return (
        rows.repartition(num_partitions, key)
        if num_partitions > 1 and input_bytes < _SMALL_INPUT_BYTES
        else rows
    )


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty and can prune from joins and unions."""
    return spark.range(1).limit(0).select().to(schema)


def union_all(dataframes: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dataframes
    )


def lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Null-safe join ``rows``, which may be skewed, to a lookup ``table`` with one row per key.

    Adaptive query execution splits a skewed partition only if both sides come directly from a shuffle. A null-safe
    join hashes its keys differently from a groupBy, so this holds even if ``table`` was just grouped by the same keys.
    """
    key_aliases = {key: f"_{key}" for key in keys}
    condition = [col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()]
    return rows.join(table.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def anti_join(rows: DataFrame, existing: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key is not in ``existing``, using a null-safe comparison."""
    return lookup(rows, existing.select(*keys), keys, "left_anti")


def find_existing_keys(existing: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Return the distinct ``key`` values in ``existing`` that also occur in ``batch``, which must not be skewed.

    An anti join can only broadcast its right side, so on its own it would shuffle a large table for every small
    batch. This semi join lets Spark broadcast a small batch's keys and scan the table without shuffling it.
    """
    return existing.select(key).distinct().join(batch.select(key), key, "left_semi")


def filter_new_rows(
    existing: DataFrame, batch: DataFrame, key: str, scratch: Scratch
) -> DataFrame:
    """Return the rows of ``batch`` whose ``key`` is not in ``existing``.

    If the existing keys are too large to broadcast, those that also occur in the batch are materialized first. Spark
    then knows their size and, if they are small enough to broadcast, avoids shuffling the batch as well.
    """
    existing_keys = existing.select(key)
    if not fits_broadcast(existing_keys):
        existing_keys = scratch.keep(find_existing_keys(existing_keys, batch, key))
    return batch.join(existing_keys, key, "left_anti")


def top_n_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], limit: int = 1
) -> DataFrame:
    """Return the first ``limit`` rows per key, according to ``order``.

    Spark also applies the limit map-side, so only a few rows of a hot key are shuffled.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return (
        rows.withColumn("_place", row_number)
        .where(col("_place") <= limit)
        .drop("_place")
    )


def top_n(rows: DataFrame, order: Sequence[Column | str], limit: int) -> DataFrame:
    """Return the first ``limit`` rows with a leading ``rank_no``. Only these rows are sorted in a single partition."""
    top_rows = rows.orderBy(*order).limit(limit)
    return top_rows.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank_no"), "*"
    )


def get_max_key(rows: DataFrame, key: str) -> int:
    """Return the maximum ``key``, or 0 if there is no positive one, so that higher values are unused and positive."""
    return max(rows.agg(F.max(key)).first()[0] or 0, 0)


def with_surrogate_keys(
    rows: DataFrame,
    key: str,
    above: int = 0,
    order: Sequence[str] = (),
    scratch: Scratch | None = None,
) -> DataFrame:
    """Assign consecutive surrogate keys in ``key``, starting at ``above`` + 1, without a shuffle or a global sort.

    Rows are numbered within each partition, by ``order`` if given, and materialized. Each partition's numbers are
    then offset by the total row count of the preceding partitions.
    """
    rows = rows.sortWithinPartitions(*order) if order else rows
    scratch = scratch or Scratch(rows.sparkSession, "keys")
    numbered = scratch.keep(rows.withColumn(key, monotonically_increasing_id()))
    partition_id = shiftright(key, _TASK_ROW_BITS)
    row_index = col(key) % 2**_TASK_ROW_BITS
    partition_sizes = dict(numbered.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
        initial=above + 1,
    )
    return numbered.withColumn(
        key, expr(f"array({', '.join(map(str, offsets))})")[partition_id] + row_index
    )


def key_range_predicate(batch: DataFrame, key: str) -> Column:
    """Build a predicate that covers every ``key`` in ``batch`` with a few ranges, split at the widest gaps.

    Parquet min/max statistics let a scan skip those gaps, so one late-arriving ID does not force it to read every
    later ID.
    """
    for shift in range(10, 64, 7):
        buckets = (
            batch.groupBy(shiftright(key, shift))
            .agg(F.min(key), F.max(key))
            .dropna()
            .take(_MAX_CELLS + 1)
        )
        if len(buckets) <= _MAX_CELLS:
            break
    if not buckets:
        return lit(False)
    _, min_keys, max_keys = zip(*sorted(buckets), strict=True)
    gaps = sorted(
        nlargest(
            _MAX_RANGES - 1,
            zip(max_keys, min_keys[1:], strict=False),
            key=lambda gap: gap[1] - gap[0],
        )
    )
    bounds = [min_keys[0], *chain.from_iterable(gaps), max_keys[-1]]
    return reduce(
        or_,
        (
            col(key).between(low, high)
            for low, high in zip(bounds[::2], bounds[1::2], strict=True)
        ),
    )
