"""I-Match document fingerprints, computed with native Spark functions only.

Very common terms carry no signal, and very rare ones are typos, dates and serial numbers. The lexicon is the IDF
range between them, and a signature is the hash of a text's sorted distinct lexicon terms. A single changed term
changes the signature, so additional signatures are computed over random subsets of the lexicon.

Based on Chowdhury et al., "Collection statistics for fast duplicate document detection", 2002, and Kołcz et al.,
"Improved robustness of signature-based near-replica detection via lexicon randomization", 2004.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_join,
    arrays_overlap,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat_ws,
    element_at,
    explode,
    inline,
    lit,
    log,
    lower,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from platewatch.llm.documents import document_key, text_or_empty
from platewatch.llm.workspace import Workspace
from platewatch.operators.relational import union_all
from platewatch.operators.salting import salted_join
from platewatch.session import TuningSetting

# Kana and Chinese are written without spaces, so each character is a term. Other terms are runs of letters and digits.
TERM_PATTERN = r"[぀-鿿]|[\p{L}\p{M}\p{N}&&[^぀-鿿]]+"
# Broadcast lexicons of up to this many terms (12 bytes each). Larger ones require shuffling the document terms.
BROADCAST_TERMS = TuningSetting("spark.platewatch.broadcastTerms", 1_000_000)


@dataclass(frozen=True)
class IMatch:
    """I-Match fingerprinting with lexicon randomization.

    A term is in the lexicon if ``ln(documents / documents with the term)`` is between ``min_idf`` and ``max_idf``.
    Each of the ``draws`` permutes the lexicon using ``seed`` and takes nested subsets at the sampling fractions in
    ``shares``. The largest fraction detects near-duplicates; smaller ones let less similar texts match occasionally.
    """

    min_idf: float = 3.0
    max_idf: float = 9.0
    draws: int = 16
    shares: tuple[float, ...] = tuple(2 / 3 / 4**step for step in range(6))
    seed: int = 0

    def lexicon(self, docs: DataFrame) -> DataFrame:
        """Return each ``term`` within the inclusive IDF range, with its ``idf``.

        IDF is computed over all rows, including duplicate and empty ones. Regardless of corpus size, the lexicon has
        at most ``exp(max_idf)`` times the mean number of distinct terms per document.
        """
        doc_frequencies = (
            docs.select(explode(_distinct_terms()).alias("term"))
            .groupBy("term")
            .count()
        )
        terms = doc_frequencies.select(
            "term", log(docs.count() / col("count")).alias("idf")
        )
        lexicon_terms = terms.where(col("idf").between(self.min_idf, self.max_idf))
        return Workspace(docs.sparkSession, "lexicon").keep(lexicon_terms)

    def fingerprints(self, docs: DataFrame, lexicon: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_terms`` (the number of lexicon terms) and ``fingerprint`` for each document.

        In the fingerprint, ``whole`` is the full-lexicon signature, and ``drawn`` holds, per draw, the signatures of
        the subsets that contain a term of the text. A text with no lexicon terms, such as a null or empty one, uses
        its text hash as its only signature and so matches only identical texts. Texts are never truncated, and their
        term counts are bounded by the lexicon size. Rows with the same id and text are deduplicated.
        """
        # Emit the key from a generator to compute it once. Selected next to one, it could be rehashed for every term.
        keyed = docs.select(
            inline(array(struct(document_key(), _distinct_terms().alias("terms"))))
        )
        terms = keyed.select("document", explode("terms").alias("term")).withColumn(
            "term", xxhash64("term")
        )
        # Join on a 64-bit term hash, then use 32-bit codes for shuffling, sorting and computing signatures.
        term_codes = lexicon.select(
            xxhash64("term").alias("term"), F.hash("term").alias("code")
        )
        if lexicon.count() <= BROADCAST_TERMS.get(docs.sparkSession):
            matched = terms.join(broadcast(term_codes), "term")
        else:
            matched = salted_join(terms, term_codes, ["term"], "inner", "document")
        per_document = union_all(
            [matched.drop("term"), docs.select(document_key())]
        ).groupBy("document")
        doc_codes = per_document.agg(sort_array(collect_set("code")).alias("codes"))

        full_signature = when(size("codes") > 0, xxhash64("codes")).otherwise(
            col("document.text_hash")
        )
        seeds = array(
            *(F.hash(lit(self.seed), lit(draw)) for draw in range(self.draws))
        )
        fingerprint = struct(
            full_signature.alias("whole"),
            transform(seeds, self._signatures).alias("drawn"),
        )
        result = doc_codes.select(
            "document.doc_id",
            size("codes").alias("n_terms"),
            fingerprint.alias("fingerprint"),
        )
        return Workspace(docs.sparkSession, "fingerprints").keep(result)

    def _signatures(self, seed: Column) -> Column:
        """Return the signatures for one draw. Its subsets are nested, so each is filtered from the previous one."""
        cutoffs = array(
            *(
                lit(round(rate * (2**32 - 1)) - 2**31)
                for rate in sorted(self.shares, reverse=True)
            )
        )

        def append_subset(acc: Column, cutoff: Column) -> Column:
            return array_append(
                acc,
                F.filter(
                    element_at(acc, -1), lambda code: F.hash(code, seed) <= cutoff
                ),
            )

        subsets = F.slice(
            aggregate(cutoffs, array("codes").cast("array<array<int>>"), append_subset),
            2,
            len(self.shares),
        )
        return transform(
            F.filter(subsets, lambda codes: size(codes) > 0),
            lambda codes: xxhash64(seed, codes),
        )


def fingerprint_similarity(first: Column, second: Column) -> Column:
    """Return the fraction of draws with a matching signature, ignoring draws that are empty in both fingerprints."""
    draw_matches = zip_with(
        first["drawn"],
        second["drawn"],
        lambda left, right: when(
            size(left) + size(right) > 0, arrays_overlap(left, right)
        ),
    )
    match_rate = try_divide(
        size(F.filter(draw_matches, lambda is_match: is_match)),
        size(array_compact(draw_matches)),
    )
    return when(first["whole"] == second["whole"], 1.0).otherwise(
        coalesce(match_rate, lit(0.0))
    )


def format_fingerprint(fingerprint: Column) -> Column:
    """Format as space-separated hex: the full-lexicon signature, then each draw's colon-separated signatures."""
    draws = transform(
        fingerprint["drawn"],
        lambda signatures: array_join(transform(signatures, F.hex), ":"),
    )
    return lower(concat_ws(" ", F.hex(fingerprint["whole"]), draws))


def _distinct_terms() -> Column:
    return array_distinct(
        regexp_extract_all(lower(text_or_empty()), lit(TERM_PATTERN), 0)
    )
