"""Rejects documents whose surface statistics are unusual for their language and source. Only native functions run."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    avg,
    col,
    concat_ws,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    log1p,
    regexp_count,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    to_json,
    transform,
    var_pop,
    when,
    xxhash64,
)

from platewatch.llm.documents import WORD_PATTERN, bind, text_or_empty, split_words
from platewatch.llm.robust_covariance import MinCovDet, chi_square_quantile
from platewatch.llm.workspace import Workspace

SYMBOLS = "[#*$%&|<>]"
WINDOW_WORDS = 5
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Rates are taken over this many more words than a text has, so that one odd word does not condemn a short text.
_SMOOTHING_WORDS = 20
# What the documents of a cohort have in common, from the whole corpus down to one source in one language.
_LEVELS = ((), ("lang",), ("lang", "source"))


@dataclass(frozen=True)
class QualityRules:
    """The two fixed rules, and the outlier rule.

    An outlier lies beyond the distance that a normal distribution exceeds with the probability ``tail``. That is
    set low because real statistics have heavier tails. A cohort of ``half_trust`` different vectors relies half on
    its own fit and half on that of the wider cohort; one of twice as many, eight ninths on its own.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    tail: float = 1e-6
    support: float = 0.75
    half_trust: int = 15


def evaluate_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Per row: ``doc_id``, the counts of ``text_statistics``, ``base_failed``, ``kept`` and ``distance``.

    ``docs`` also need a ``lang`` and a ``source``, where null is a value like any other. A text fails the base rules
    if it is too short or too repetitive. The others are kept unless their squared Mahalanobis distance from the
    robust fit of their language and source exceeds the bar; a tie is kept. That fit is shrunk towards the language's,
    and this towards the corpus's, so that every such text has a distance, even the only one of its language.

    Equal vectors count once in a fit, so a flood of copies cannot make itself the norm. Repeated rows are judged alike.
    A text of any length is measured whole, in memory proportional to its length.
    """
    n_words, (values, least_variances) = col("n_words"), zip(
        *_outlier_features(), strict=True
    )
    base_failed = (n_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    scratch = Workspace(docs.sparkSession, "statistics")
    measured = scratch.keep(compute_text_statistics(docs)).withColumns(
        {"base_failed": base_failed, "vector": array(*values)}
    )
    sound = measured.where(~col("base_failed")).select(
        "lang", "source", "vector", "n_words", "word_chars"
    )
    samples = scratch.keep(sound.distinct())

    variances = samples.agg(*least_variances).first()
    estimator = MinCovDet(
        [math.sqrt(variance or 1) for variance in variances], rules.support
    )
    fits = _nested_fits(samples, estimator, rules.half_trust, scratch)
    judged = estimator.distances(
        measured.withColumn("cohort", _cohort_key(len(_LEVELS) - 1)), fits
    )
    kept = ~col("base_failed") & (
        col("distance") <= chi_square_quantile(1 - rules.tail, len(values))
    )
    return judged.select(
        "doc_id",
        *COUNTS,
        "base_failed",
        kept.alias("kept"),
        F.round("distance", 3).alias("distance")
    )


def compute_text_statistics(docs: DataFrame) -> DataFrame:
    """Per row: ``doc_id``, ``lang``, ``source`` and what is counted in its whole text.

    ``word_chars`` are the code points in words, ``n_dup_lines`` the lines with a word that equal an earlier one, and
    ``n_repeat_words`` the words in any run of five that occurs twice.
    """
    text = col("text")
    words = col("words")
    lines = col("lines")
    split = docs.select(
        "doc_id", "lang", "source", text_or_empty().alias("text")
    ).withColumns(
        {
            "words": split_words(text),
            "lines": F.filter(
                F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
            ),
        }
    )
    counts = {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_symbols": regexp_count(text, lit(SYMBOLS)),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _repeated_ngram_words(words),
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
    }
    named = (count.cast("bigint").alias(name) for name, count in counts.items())
    return split.select("doc_id", "lang", "source", *named)


def _repeated_ngram_words(words: Column) -> Column:
    """Sorting brings equal windows together. Most texts are spared that, as not even their windows' hashes repeat."""
    starts = sequence(lit(0), size(words) - WINDOW_WORDS)

    def window(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(WINDOW_WORDS)]

    def repeated_starts(ordered: Column) -> Column:
        def has_twin(entry: Column, place: Column) -> Column:
            return entry["window"].isin(
                get(ordered, place - 1)["window"], get(ordered, place + 1)["window"]
            )

        return sort_array(F.filter(ordered, has_twin)["start"])

    def covered(found: Column) -> Column:
        fresh = transform(
            found,
            lambda start, place: least(
                start - get(found, place - 1), lit(WINDOW_WORDS)
            ),
        )
        return aggregate(fresh, lit(0), lambda total, count: total + count)

    distinct_hashes = size(
        array_distinct(transform(starts, lambda start: xxhash64(*window(start))))
    )
    entries = transform(
        starts,
        lambda at: struct(
            concat_ws(" ", *window(at)).alias("window"), at.alias("start")
        ),
    )
    return (
        when(size(words) <= WINDOW_WORDS, 0)
        .when(distinct_hashes == size(words) - (WINDOW_WORDS - 1), 0)
        .otherwise(bind(bind(sort_array(entries), repeated_starts), covered))
    )


def _outlier_features() -> list[tuple[Column, Column]]:
    """The statistics, transformed to be roughly normal, each with the aggregate that gives its ridge.

    Most texts agree in having no symbol or repeat at all, which would leave a fit singular. So it gets the variance
    that Poisson counts have in texts of the corpus's lengths. Length, no fault in itself, gets that of the corpus.
    """
    n_words = col("n_words")
    word_chars = col("word_chars")

    def rate(count: str, per_event: int = 1) -> tuple[Column, Column]:
        words = n_words + _SMOOTHING_WORDS
        return sqrt(col(count) / words), avg(per_event / (4 * words))

    return [
        (log1p(n_words), var_pop(log1p(n_words))),
        (log1p(word_chars / greatest(n_words, lit(1))), avg(1 / (word_chars + 1))),
        rate("n_symbols"),
        rate("n_capitals"),
        rate("n_dup_lines"),
        rate("n_repeat_words", per_event=2 * WINDOW_WORDS),
    ]


def _cohort_key(level: int) -> Column:
    return xxhash64(to_json(struct(lit(level), *_LEVELS[level])))


def _nested_fits(
    samples: DataFrame, estimator: MinCovDet, half_trust: int, scratch: Workspace
) -> DataFrame:
    """The shrunk fits of the narrowest cohorts. Those of all levels are found in the same passes."""

    def membership(level: int) -> Column:
        parent = _cohort_key(max(level - 1, 0))
        return struct(
            lit(level).alias("level"),
            _cohort_key(level).alias("cohort"),
            parent.alias("parent"),
        )

    points = scratch.keep(
        samples.select(inline(array(*map(membership, range(len(_LEVELS))))), "vector")
    )
    sizes = points.groupBy("level", "cohort", "parent").count()
    own = estimator.fit(points.select("cohort", "vector"), scratch).join(
        sizes, "cohort"
    )
    # Falls so steeply that an outlier among a handful of texts cannot widen its cohort's fit enough to hide in it.
    trust = 1 / (1 + (half_trust / col("count")) ** 3)
    fits = own.where(col("level") == 0)
    for level in range(1, len(_LEVELS)):
        fits = scratch.keep(
            estimator.shrunk(own.where(col("level") == level), fits, trust)
        )
    return fits
