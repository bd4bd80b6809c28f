"""Resamples sources to target mixture weights, with a cap on how often any document is repeated."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    nanvl,
    sequence,
    shiftright,
    shiftrightunsigned,
    try_divide,
    when,
    xxhash64,
)

from platewatch.llm.documents import pack_rows, text_or_empty, split_words
from platewatch.llm.workspace import Workspace
from platewatch.operators.relational import lookup
from platewatch.operators.salting import salted_join

# Each source's cutoff is found in three steps: among 256 hash blocks, that block's 256 ranges, and that range's hashes.
_BLOCK_BITS, _RANGE_BITS = 55, 47


class SourceMixer:
    """Computes how many copies of each row of ``docs`` to sample. Requires a ``source`` column; sizes are word counts.

    A total of ``budget`` times the corpus size is allocated to sources in proportion to their ``weight`` in
    ``weights``, capped at ``max_epochs`` times each source's size. Each source is repeated for as many full epochs as
    fit its target. The remainder is sampled in a hash order seeded by ``seed``, to within half a document.

    Null is treated as a regular source. Sources with no positive weight or no words are excluded, and multiple
    weights for a source are summed. Duplicate rows all count towards the size and get the same number of copies.
    Documents are never truncated, so a very long one can leave its source correspondingly further from the target.
    """

    def __init__(
        self,
        docs: DataFrame,
        weights: DataFrame,
        budget: float = 1.0,
        max_epochs: int = 3,
        seed: int = 0,
    ) -> None:
        self._docs = docs
        self._draw = shiftrightunsigned(
            xxhash64(lit(seed), "doc_id", text_or_empty()), 1
        ).alias("draw")
        workspace = Workspace(docs.sparkSession, "mix")
        size = F.size(split_words(text_or_empty())).cast("bigint").alias("size")
        self._sized = workspace.keep(docs.select("doc_id", "source", size, self._draw))

        source_sizes = self._sized.groupBy("source").agg(
            F.sum("size").alias("source_size")
        )
        source_weights = weights.groupBy("source").agg(
            F.sum(col("weight").cast("double")).alias("weight")
        )
        targets = water_fill(
            workspace.keep(lookup(source_sizes, source_weights, ["source"])),
            budget,
            max_epochs,
        )
        self._sources = workspace.keep(_with_sampling_cutoffs(targets, self._sized))

    def report(self) -> DataFrame:
        """Return the sampling plan, with one row per input row.

        Columns: ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` (words sampled), ``copies``, ``source``.
        """
        sampled_words = (col("size") * col("copies")).alias("taken")
        plan = self._with_copies(self._sized)
        return plan.select(
            "doc_id", "size", "source_size", "target", sampled_words, "copies", "source"
        )

    def documents(self) -> DataFrame:
        """Return the mixed corpus, one row per copy, numbered from 1 in ``epoch`` (overwritten if already present)."""
        sampled = self._with_copies(pack_rows(self._docs, "source", self._draw)).where(
            col("copies") > 0
        )
        exploded = sampled.select(
            "row", explode(sequence(lit(1), "copies")).alias("epoch")
        )
        return exploded.select(
            col("row").withField("epoch", col("epoch")).alias("row")
        ).select("row.*")

    def _with_copies(self, df: DataFrame) -> DataFrame:
        joined = salted_join(
            df,
            self._sources,
            ["source"],
            "inner",
            "draw",
            like=self._sized,
            join=lookup,
        )
        return joined.withColumn(
            "copies", col("epochs") + when(col("draw") <= col("cut"), 1).otherwise(0)
        )


def water_fill(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Add a ``target`` column by water-filling: ``weight`` times a shared level, up to ``max_epochs * source_size``.

    Each iteration clamps the sources that have reached their cap and redistributes the excess among the rest. If all
    sources are clamped, the targets sum to less than the budget. Only aggregates are collected to the driver.
    """
    weight = greatest(nanvl("weight", lit(0.0)), lit(0.0))
    size = col("source_size")
    cap = size * max_epochs
    level, prev_num_clamped = 0.0, -1
    while True:
        is_clamped = weight * level >= cap
        sums = (
            F.sum(size),
            F.sum(when(is_clamped, cap).otherwise(0)),
            F.sum(when(~is_clamped, weight)),
        )
        num_clamped, total_size, allocated, unclamped_weight = sources.agg(
            count_if(is_clamped), *sums
        ).first()
        if num_clamped == prev_num_clamped or not unclamped_weight:
            return sources.withColumn(
                "target", least(weight * level, cap.cast("double"))
            )
        level = max(level, (budget * total_size - allocated) / unclamped_weight)
        prev_num_clamped = num_clamped


def _with_sampling_cutoffs(targets: DataFrame, doc_sizes: DataFrame) -> DataFrame:
    """Add each source's number of full ``epochs`` and its ``cut``: the highest hash given an extra copy, or null."""
    epochs = coalesce(floor(try_divide("target", "source_size")), lit(0)).cast("int")
    sources = targets.withColumn("epochs", epochs)
    remainders = sources.select(
        "source", (col("target") - col("epochs") * col("source_size")).alias("missing")
    )

    bucketed = doc_sizes.withColumns(
        {
            "block": shiftright("draw", _BLOCK_BITS),
            "range": shiftright("draw", _RANGE_BITS),
        }
    )
    cutoff_blocks = _find_cutoff_step(
        lookup(_sum_sizes(bucketed, "block"), remainders, ["source"]), "block"
    ).drop("size")
    ranges = lookup(
        _sum_sizes(bucketed, "block", "range"),
        cutoff_blocks,
        ["source", "block"],
        "inner",
    )
    cutoff_ranges = _find_cutoff_step(ranges, "range").drop("block", "size")
    candidates = lookup(bucketed, cutoff_ranges, ["source", "range"], "inner")
    cutoff_hashes = _find_cutoff_step(_sum_sizes(candidates, "draw", "missing"), "draw")
    cutoff = when(2 * col("missing") >= col("size"), col("draw")).otherwise(
        col("draw") - 1
    )
    return lookup(
        sources, cutoff_hashes.select("source", cutoff.alias("cut")), ["source"]
    )


def _sum_sizes(df: DataFrame, *keys: Column | str) -> DataFrame:
    return df.groupBy("source", *keys).agg(F.sum("size").alias("size"))


def _find_cutoff_step(buckets: DataFrame, order_col: str) -> DataFrame:
    """Return each source's bucket where the cumulative size reaches ``missing``, reducing it by all earlier buckets."""
    preceding_size = F.sum("size").over(
        Window.partitionBy("source").orderBy(order_col)
    ) - col("size")
    remaining = buckets.withColumn("missing", col("missing") - preceding_size)
    return remaining.where((col("missing") > 0) & (col("missing") <= col("size")))
