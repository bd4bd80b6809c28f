"""Per-language byte n-gram models with interpolated modified Kneser-Ney smoothing, stored in DataFrames.

Bytes need no tokenizer, have no out-of-vocabulary tokens, and let an n-gram be packed losslessly into a bigint.

Based on Chen and Goodman, "An empirical study of smoothing techniques for language modeling", 1998.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    count_if,
    element_at,
    least,
    lit,
    map_from_entries,
    shiftright,
    size,
    struct,
    transform_values,
    try_divide,
    try_element_at,
    when,
)

from platewatch.llm.scanning import cast_text_to_binary, slices
from platewatch.llm.workspace import Workspace
from platewatch.operators.relational import lookup, union_all

ORDER = 5
MAX_ORDER = 7
VOCAB_SIZE = 256
# Left-pads each text. This byte never occurs in UTF-8.
PADDING = b"\xff"
# The lowest-order tables have the most skewed join keys. Broadcast tables with up to this many n-grams.
MAX_BROADCAST_NGRAMS = 100_000

_BLOCK_BYTES = 2**20
_COUNT_BUFFER_BYTES = 2**22


@dataclass(frozen=True)
class KneserNey:
    """A trained model. ``sizes`` maps each order to its number of n-grams.

    ``contexts`` has one row per ``lang``, ``order`` and ``context``, with the discounted next-byte probabilities in
    ``shares`` (at most 256 entries) and the ``backoff`` weight for the next lower order.
    """

    order: int
    contexts: DataFrame
    sizes: Mapping[int, int]

    @classmethod
    def train(cls, texts: DataFrame, order: int = ORDER) -> "KneserNey":
        """Count the n-grams in ``text`` per ``lang`` and smooth the counts."""
        if not 1 <= order <= MAX_ORDER:
            raise ValueError(f"The order must be from 1 to {MAX_ORDER}.")
        with Workspace(texts.sparkSession, "counts") as scratch:
            counts = scratch.keep(
                _add_lower_orders(scratch.keep(count_ngrams(texts, order)), order)
            )
            contexts = Workspace(texts.sparkSession, "model").keep(
                _smooth_counts(counts)
            )
        return cls(
            order,
            contexts,
            dict(contexts.groupBy("order").agg(F.sum(size("shares"))).collect()),
        )

    def probabilities(self, ngrams: DataFrame) -> DataFrame:
        """Add the ``probability`` of each ``gram``'s last byte, given its preceding bytes and ``lang``.

        Starts from the uniform distribution and interpolates with one join per order. Unknown languages stay uniform.
        """
        scored = ngrams.withColumn("probability", lit(1 / VOCAB_SIZE))
        discounted_prob = coalesce(try_element_at("shares", _last_bytes(1)), lit(0.0))
        interpolated = discounted_prob + coalesce("backoff", lit(1.0)) * col(
            "probability"
        )
        for order in range(1, self.order + 1):
            table = self.contexts.where(col("order") == order).drop("order")
            table = (
                broadcast(table)
                if self.sizes.get(order, 0) <= MAX_BROADCAST_NGRAMS
                else table
            )
            keyed = scored.withColumn("context", shiftright(_last_bytes(order), 8))
            joined = lookup(keyed, table, ["lang", "context"])
            scored = joined.select(*ngrams.columns, interpolated.alias("probability"))
        return scored


def iter_ngram_blocks(text: bytes, order: int) -> Iterator[np.ndarray]:
    """Yield the n-gram ending at each byte of ``text``, packed big-endian, in arrays of bounded size."""
    padded = PADDING * 7 + text
    for start in range(0, len(text), _BLOCK_BYTES):
        windows = np.ndarray(
            min(_BLOCK_BYTES, len(text) - start), ">i8", padded, start, strides=(1,)
        )
        yield windows & (VOCAB_SIZE**order - 1)


def count_ngrams(texts: DataFrame, order: int) -> DataFrame:
    """Return the ``count`` of each ``gram`` per ``lang``. Tasks pre-aggregate millions of bytes at a time."""

    def emit_counts(
        blocks_by_lang: Mapping[str | None, list[np.ndarray]],
    ) -> Iterator[pa.RecordBatch]:
        for lang, blocks in blocks_by_lang.items():
            ngrams, counts = np.unique(np.concatenate(blocks), return_counts=True)
            langs = pa.repeat(pa.scalar(lang, pa.string()), len(ngrams))
            yield pa.record_batch({"lang": langs, "gram": ngrams, "count": counts})

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks_by_lang = defaultdict(list)
        buffered_bytes = 0
        rows = (
            row
            for chunk in slices(batches)
            for row in zip(*chunk.to_pydict().values(), strict=True)
        )
        for lang, text in rows:
            for block in iter_ngram_blocks(text, order):
                blocks_by_lang[lang].append(block)
                buffered_bytes += len(block)
                if buffered_bytes >= _COUNT_BUFFER_BYTES:
                    yield from emit_counts(blocks_by_lang)
                    blocks_by_lang = defaultdict(list)
                    buffered_bytes = 0
        yield from emit_counts(blocks_by_lang)

    binary_texts = cast_text_to_binary(texts.select(col("lang").cast("string"), "text"))
    partial_counts = binary_texts.mapInArrow(
        count_partition, "lang string, gram bigint, count bigint"
    )
    return partial_counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))


def _last_bytes(num_bytes: int) -> Column:
    return col("gram").bitwiseAND(VOCAB_SIZE**num_bytes - 1)


def _add_lower_orders(highest_order_counts: DataFrame, order: int) -> DataFrame:
    """Add continuation counts for the lower orders: the number of distinct bytes that precede each n-gram."""
    tables = [highest_order_counts]
    for lower_order in range(order - 1, 0, -1):
        tables.append(
            tables[-1].groupBy("lang", _last_bytes(lower_order).alias("gram")).count()
        )
    return union_all(
        table.withColumn("order", lit(order - offset))
        for offset, table in enumerate(tables)
    )


def _estimate_discounts(counts: DataFrame) -> DataFrame:
    """Estimate the discounts for counts of one, two, and three or more, per language and order.

    Falls back to half the count when the data is too sparse to give an estimate between zero and the count.
    """
    count_of_counts = {count: count_if(col("count") == count) for count in (1, 2, 3, 4)}
    scale = try_divide(count_of_counts[1], count_of_counts[1] + 2 * count_of_counts[2])

    def estimate_discount(count: int) -> Column:
        estimate = count - (count + 1) * scale * try_divide(
            count_of_counts[count + 1], count_of_counts[count]
        )
        return when((estimate > 0) & (estimate < count), estimate).otherwise(count / 2)

    return counts.groupBy("lang", "order").agg(
        array(*map(estimate_discount, (1, 2, 3))).alias("discounts")
    )


def _smooth_counts(counts: DataFrame) -> DataFrame:
    discount = element_at("discounts", least("count", lit(3)).cast("int"))
    with_discounts = lookup(counts, _estimate_discounts(counts), ["lang", "order"])
    context_totals = with_discounts.groupBy(
        "lang", "order", shiftright("gram", 8).alias("context")
    ).agg(
        map_from_entries(
            collect_list(struct(_last_bytes(1), col("count") - discount))
        ).alias("kept"),
        F.sum(discount).alias("freed"),
        F.sum("count").alias("total"),
    )
    discounted_probs = transform_values(
        "kept", lambda symbol, discounted_count: discounted_count / col("total")
    )
    backoff = col("freed") / col("total")
    return context_totals.select(
        "lang",
        "order",
        "context",
        discounted_probs.alias("shares"),
        backoff.alias("backoff"),
    )
