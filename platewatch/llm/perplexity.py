"""Scores and filters documents by their perplexity under a language model trained on trusted text."""

from collections import defaultdict
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    coalesce,
    col,
    desc,
    every,
    exp,
    explode,
    inline,
    lit,
    log,
    octet_length,
    percentile,
    pmod,
    rint,
    size,
    some,
    struct,
    try_divide,
    when,
    xxhash64,
)

from platewatch.llm.documents import document_key, text_or_empty, exclude_documents
from platewatch.llm.kneser_ney import ORDER, KneserNey, count_ngrams, iter_ngram_blocks
from platewatch.llm.scanning import Reader, scan_texts
from platewatch.llm.workspace import Workspace
from platewatch.operators.relational import lookup

# The most frequent (hot) n-grams would dominate a join, so the costs of up to this many are broadcast instead.
MAX_CACHED_NGRAMS = 500_000
# Maximum number of trusted ids to broadcast.
MAX_TRUSTED_TEXTS = 1_000_000

# Sample size for finding hot n-grams. The sample only affects where an n-gram is looked up, never its cost.
_SAMPLE_DOCUMENTS = 20_000
# Costs (negative log probabilities) are integer millionths of a nat, so sums do not depend on the order of addition.
_COST_PER_NAT = 1_000_000
_SLOTS_PER_NGRAM = 8
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class PerplexityConfig:
    """Filter settings. Each language's threshold is ``slack`` times the ``quantile`` of its held-out perplexities.

    One in every ``hold_out_every`` trusted texts is held out, because perplexity on training data is biased low.
    Unlike a quantile of the corpus itself, this threshold rejects almost nothing from a clean corpus.
    """

    quantile: float = 0.95
    slack: float = 1.2
    hold_out_every: int = 5
    order: int = ORDER


def select_trusted_texts(
    docs: DataFrame, labels: DataFrame, max_trusted: int = MAX_TRUSTED_TEXTS
) -> DataFrame:
    """Return the ``lang`` and ``text`` of documents that have a ``quality`` of 1 and are not ``toxic`` in ``labels``.

    ``max_trusted`` does not limit the result. Up to that many ids are broadcast to avoid shuffling the texts; larger
    id sets fall back to a shuffle join.
    """
    ids = (
        labels.where((col("quality") == 1) & ~col("toxic").eqNullSafe(1))
        .select("doc_id")
        .dropna()
        .distinct()
    )
    texts = docs.select("doc_id", "lang", "text")
    if ids.count() <= max_trusted:
        return texts.join(broadcast(ids), "doc_id", "left_semi").drop("doc_id")
    # Training reads the texts several times, so materialize the join to shuffle them only once.
    return Workspace(docs.sparkSession, "trusted").keep(
        texts.join(ids, "doc_id", "left_semi").drop("doc_id")
    )


def split_trusted(
    trusted: DataFrame, hold_out_every: int
) -> tuple[DataFrame, DataFrame]:
    """Split trusted texts into training and held-out sets of ``lang`` and ``text``, dropping empty texts.

    The split is by text hash, so duplicates stay together. If a language is missing from one set, its text with the
    lowest hash is reassigned to that set. A language's only distinct text always goes to the training set.
    """
    texts = trusted.select("lang", "text").where(octet_length(text_or_empty()) > 0)
    text_hash = xxhash64(text_or_empty())
    is_sampled = pmod(text_hash, lit(hold_out_every)) == 0
    needs_rebalance = every(is_sampled) | (
        ~some(is_sampled) & (F.min(text_hash) < F.max(text_hash))
    )
    reassigned = (
        texts.groupBy("lang")
        .agg(when(needs_rebalance, F.min(text_hash)).alias("mover"))
        .dropna(subset="mover")
    )
    joined = lookup(
        texts, Workspace(trusted.sparkSession, "hold-out").keep(reassigned), ["lang"]
    )
    is_held_out = is_sampled != text_hash.eqNullSafe(col("mover"))
    return joined.where(~is_held_out).drop("mover"), joined.where(is_held_out).drop(
        "mover"
    )


def classify_quality(
    docs: DataFrame, trusted: DataFrame, config: PerplexityConfig = PerplexityConfig()
) -> DataFrame:
    """Compare each row's per-byte perplexity with the threshold for its language.

    Returns ``doc_id``, ``lang``, ``perplexity``, ``threshold``, ``kept`` and ``document`` for each row.

    Empty texts have null perplexity and are rejected; texts exactly at the threshold are kept. Null is treated as a
    regular language. A language with fewer than two distinct ``trusted`` texts cannot be split into training and
    held-out sets, so it has no threshold and its texts are kept. Duplicate rows get the same result, and texts are
    never truncated.
    """
    train, held_out = split_trusted(trusted, config.hold_out_every)
    model = KneserNey.train(train, config.order)
    # Score the held-out texts in the same pass. They are identified by their null document key.
    texts = docs.select(document_key(), "lang", "text").unionByName(
        held_out, allowMissingColumns=True
    )
    scores = perplexities(texts, model)
    is_corpus_doc = col("document").isNotNull()
    perplexity = col("perplexity")

    # Rounding leaves a few thousand distinct values, so the exact quantile needs little memory at any row count.
    quantile = exp(percentile(F.round(log(perplexity), 3), config.quantile))
    thresholds = (
        scores.where(~is_corpus_doc)
        .groupBy("lang")
        .agg((quantile * config.slack).alias("threshold"))
    )
    is_kept = coalesce(perplexity <= col("threshold"), perplexity.isNotNull())
    doc_scores = lookup(scores.where(is_corpus_doc), thresholds, ["lang"])
    return doc_scores.select(
        "document.doc_id",
        "lang",
        "perplexity",
        "threshold",
        is_kept.alias("kept"),
        "document",
    )


def remove_low_quality(
    docs: DataFrame, trusted: DataFrame, config: PerplexityConfig = PerplexityConfig()
) -> DataFrame:
    """Return the rows of ``docs`` that pass ``classify_quality``, unchanged."""
    return exclude_documents(
        docs,
        classify_quality(docs, trusted, config)
        .where(~col("kept"))
        .select("document", "lang"),
    )


def perplexities(
    texts: DataFrame, model: KneserNey, hot_grams: int = MAX_CACHED_NGRAMS
) -> DataFrame:
    """Replace each row's ``text`` with its ``perplexity`` under the model for its ``lang``, or null if it is empty.

    The scan sums the broadcast costs of hot n-grams and emits the cold ones, which are then joined to the model tables.
    """
    passthrough = struct(
        *(texts[name] for name in texts.columns if name != "text")
    ).alias("carried")
    packed = texts.select(passthrough, col("lang").cast("string"), "text")
    hot = texts.sparkSession.sparkContext.broadcast(
        _get_frequent_ngram_costs(packed, model, hot_grams)
    )
    schema = (
        "n_bytes bigint, hot_cost bigint, grams array<bigint>, counts array<bigint>"
    )
    with Workspace(texts.sparkSession, "scoring") as workspace:
        keyed = packed.withColumn("text_id", xxhash64("lang", lit(0), text_or_empty()))
        scanned = workspace.keep(
            scan_texts(
                keyed, schema, partial(_make_scoring_reader, hot, model.order), "lang"
            )
        )
        hot.destroy()

        # Deduplicate so that each text is looked up once. Length and hot cost guard against hash collisions.
        dedup_keys = ["text_id", "n_bytes", "hot_cost"]
        deduped = scanned.where(size("grams") > 0).dropDuplicates(dedup_keys)
        counts = deduped.select(
            *dedup_keys,
            "lang",
            inline(arrays_zip("grams", "counts")).alias("gram", "count"),
        )
        cold_ngrams = scanned.select("lang", explode("grams").alias("gram")).distinct()
        with_costs = lookup(
            counts,
            workspace.keep(_costs(cold_ngrams, model)),
            ["lang", "gram"],
            "inner",
        )
        cold_costs = with_costs.groupBy(dedup_keys).agg(
            F.sum(col("count") * col("cost")).alias("cold_cost")
        )

        nats = (col("hot_cost") + coalesce("cold_cost", lit(0))) / _COST_PER_NAT
        perplexity = exp(try_divide(nats, col("n_bytes"))).alias("perplexity")
        scores = scanned.join(cold_costs, dedup_keys, "left").select(
            "carried.*", perplexity
        )
        return Workspace(texts.sparkSession, "perplexities").keep(scores)


def _costs(ngrams: DataFrame, model: KneserNey) -> DataFrame:
    cost = rint(-log("probability") * _COST_PER_NAT).cast("bigint")
    return model.probabilities(ngrams).select(*ngrams.columns, cost.alias("cost"))


def _get_frequent_ngram_costs(
    texts: DataFrame, model: KneserNey, limit: int
) -> pa.Table:
    """Return the costs of up to ``limit`` of the most frequent n-grams in a sample of ``texts``."""
    sample = texts.sample(min(_SAMPLE_DOCUMENTS / max(texts.count(), 1), 1.0), seed=0)
    frequent = count_ngrams(sample, model.order).where(col("count") > 1)
    with Workspace(texts.sparkSession, "hot-grams") as workspace:
        top_ngrams = workspace.keep(frequent.orderBy(desc("count")).limit(limit))
        return _costs(top_ngrams, model).toArrow()


class _CostCache:
    """A direct-mapped cache of n-gram costs. On a collision, the last n-gram is kept and the others count as cold."""

    def __init__(self, ngrams: np.ndarray, costs: np.ndarray) -> None:
        self._bits = (len(ngrams) * _SLOTS_PER_NGRAM + 1).bit_length()
        self._grams = np.append(ngrams, -1)
        self._costs = np.append(costs, 0)
        self._entries = np.full(2**self._bits, -1, np.int32)
        self._entries[self._slots(ngrams)] = np.arange(len(ngrams))

    def split(self, ngrams: np.ndarray) -> tuple[int, np.ndarray]:
        """Return the total cost of the cache hits and an array of the cache misses."""
        entries = self._entries.take(self._slots(ngrams))
        is_hit = self._grams.take(entries) == ngrams
        return int(self._costs.take(entries).sum(where=is_hit)), ngrams[~is_hit]

    def _slots(self, ngrams: np.ndarray) -> np.ndarray:
        return (
            ngrams.view(np.uint64) * _GOLDEN_RATIO >> np.uint64(64 - self._bits)
        ).view(np.int64)


def _make_scoring_reader(hot: Broadcast[pa.Table], order: int) -> Reader:
    empty = np.empty(0, np.int64)
    caches = defaultdict(partial(_CostCache, empty, empty))
    sorted_by_count = hot.value.sort_by("count")
    by_lang = sorted_by_count.group_by("lang", use_threads=False).aggregate(
        [("gram", "list"), ("cost", "list")]
    )
    for lang, ngrams, costs in zip(
        by_lang["lang"], by_lang["gram_list"], by_lang["cost_list"], strict=True
    ):
        caches[lang.as_py()] = _CostCache(
            ngrams.values.to_numpy(), costs.values.to_numpy()
        )

    def score(text: bytes, lang: str | None) -> tuple[int, int, np.ndarray, np.ndarray]:
        costs, misses = zip(
            (0, empty),
            *map(caches[lang].split, iter_ngram_blocks(text, order)),
            strict=True,
        )
        return (
            len(text),
            sum(costs),
            *np.unique(np.concatenate(misses), return_counts=True),
        )

    return partial(map, score)
