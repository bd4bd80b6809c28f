import math
import random
import re
import struct
from collections import Counter
from functools import reduce
from statistics import mean

import pytest
import regex
import xxhash
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collect_list, lit, shiftright, when

from platewatch.llm.imatch import (
    BROADCAST_TERMS,
    IMatch,
    format_fingerprint,
    fingerprint_similarity,
)
from platewatch.llm.workspace import Workspace
from platewatch.session import SEGMENT_ROWS, settings
from tests.llm.corpus import sorted_rows, documents, edge_case_documents, random_text

IMATCH = IMatch(min_idf=1.0, max_idf=4.5)


def extract_terms(text):
    return set(
        regex.findall(
            r"\p{Han}|(?:(?!\p{Han})[\p{L}\p{M}\p{N}])+", (text or "").lower()
        )
    )


def chained_hash(values):
    """Reproduce Spark's xxhash64 for a sequence of 32-bit integers."""
    digest = reduce(
        lambda seed, value: xxhash.xxh64_intdigest(struct.pack("<i", value), seed),
        values,
        42,
    )
    return digest - 2**64 * (digest >= 2**63)


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(20)
    return [(doc_id, random_text(rng, rng.randint(80, 300))) for doc_id in range(120)]


def compute_similarities(spark, corpus, pairs):
    texts = [
        (2 * pair_id + side, pair[side])
        for pair_id, pair in enumerate(pairs)
        for side in (0, 1)
    ]
    fingerprints_df = IMATCH.fingerprints(
        documents(spark, texts), IMATCH.lexicon(documents(spark, corpus))
    )
    pairs_df = fingerprints_df.groupBy(shiftright("doc_id", 1).alias("pair")).agg(
        collect_list("fingerprint").alias("both")
    )
    first, second = col("both")[0], col("both")[1]
    results = (
        pairs_df.orderBy("pair")
        .select(
            fingerprint_similarity(first, second),
            format_fingerprint(first) == format_fingerprint(second),
        )
        .collect()
    )
    return [tuple(row) for row in results]


@pytest.mark.parametrize(
    "broadcast_terms", [BROADCAST_TERMS.default, 0], ids=["broadcast", "shuffled"]
)
def test_lexicon_and_signatures_match_reference_implementation(
    spark, corpus, broadcast_terms
):
    rows = [*corpus, *edge_case_documents(), (500, "ÜNÏ 漢字")]
    doc_frequencies = Counter(
        term for _, text, *_ in rows for term in extract_terms(text)
    )
    lexicon_terms = {
        term
        for term, count in doc_frequencies.items()
        if 1.0 <= math.log(len(rows) / count) <= 4.5
    }
    conf = {
        BROADCAST_TERMS.key: broadcast_terms,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        SEGMENT_ROWS.key: 5,
    }
    with settings(spark, conf):
        lexicon_df = IMATCH.lexicon(documents(spark, rows))
        fingerprints_df = IMATCH.fingerprints(documents(spark, rows), lexicon_df)

    seeds = (
        spark.range(1)
        .select(*(F.hash(lit(0), lit(draw)) for draw in range(IMATCH.draws)))
        .first()
    )
    uniforms_col = array(
        *(
            (F.hash(F.hash("term"), lit(seed)).cast("bigint") + 2**31) / 2**32
            for seed in seeds
        )
    )
    hashes_by_term = {
        term: (term_hash, uniforms)
        for term, term_hash, uniforms in lexicon_df.select(
            "term", F.hash("term"), uniforms_col
        ).collect()
    }
    assert (
        hashes_by_term.keys() == lexicon_terms
        and {"ünï", "漢"} <= lexicon_terms
        and len(lexicon_terms) < len(doc_frequencies)
    )

    expected = []
    for doc_id, text in {row[:2] for row in rows}:
        terms = sorted(
            hashes_by_term[term] for term in extract_terms(text) & lexicon_terms
        )
        subsets_by_draw = [
            [
                [
                    seed,
                    *(
                        term_hash
                        for term_hash, uniforms in terms
                        if uniforms[draw] <= fraction
                    ),
                ]
                for fraction in IMATCH.shares
            ]
            for draw, seed in enumerate(seeds)
        ]
        signatures = [
            [chained_hash(subset) for subset in subsets if subset[1:]]
            for subsets in subsets_by_draw
        ]
        expected.append(
            (
                doc_id,
                len(terms),
                chained_hash(term_hash for term_hash, _ in terms) if terms else None,
                signatures,
            )
        )
    full_signature = when(col("n_terms") > 0, col("fingerprint.whole"))
    assert sorted_rows(
        fingerprints_df, "doc_id", "n_terms", full_signature, "fingerprint.drawn"
    ) == sorted_rows(expected)


def test_fingerprint_ignores_order_case_repeats_and_terms_outside_idf_range(
    spark, corpus
):
    text = corpus[0][1]
    variants = [
        text,
        text.upper(),
        ", ".join(reversed(text.split())),
        f"{text} {text}",
        f"{text} ba de visitor 4711",
    ]
    assert compute_similarities(
        spark, corpus, [(text, variant) for variant in variants]
    ) == [(1.0, True)] * len(variants)


def test_similarity_decreases_as_more_text_is_replaced(spark, corpus):
    texts = [text for _, text in corpus]

    def make_edited_pair(index, fraction):
        n_replaced = round(len(texts[index]) * fraction)
        return (
            texts[index],
            texts[index][n_replaced:] + " " + texts[index + 1][:n_replaced],
        )

    fractions = (0.02, 0.2, 0.5, 1.0)
    results = compute_similarities(
        spark,
        corpus,
        [
            make_edited_pair(index, fraction)
            for fraction in fractions
            for index in range(60)
        ],
    )
    mean_2pct, mean_20pct, mean_50pct, mean_100pct = (
        mean(similarity for similarity, _ in results[start : start + 60])
        for start in range(0, 240, 60)
    )
    assert 1 > mean_2pct > 0.85 > mean_20pct > 0.4 > mean_50pct > 0.15 > mean_100pct


def test_texts_without_lexicon_terms_match_only_themselves(spark, corpus):
    pairs = [(None, ""), ("qqq", "qqq"), ("qqq", "www"), ("", corpus[0][1])]
    assert compute_similarities(spark, corpus, pairs) == [
        (1.0, True),
        (1.0, True),
        (0.0, False),
        (0.0, False),
    ]


def test_idf_bounds_are_inclusive(spark):
    docs_df = documents(spark, [(1, "both one"), (2, "both")])
    assert sorted_rows(IMatch(min_idf=0.0, max_idf=0.0).lexicon(docs_df), "term") == [
        ("both",)
    ]


def test_plans_have_no_python_udfs_or_cross_joins(spark, corpus, monkeypatch):
    plans, original_keep = [], Workspace.keep

    def spy_keep(self, rows):
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        return original_keep(self, rows)

    monkeypatch.setattr(Workspace, "keep", spy_keep)
    docs_df = documents(spark, corpus)
    IMATCH.fingerprints(docs_df, IMATCH.lexicon(docs_df))
    assert len(plans) == 2 and not re.search(
        "Python|InArrow|Pandas|Cartesian|NestedLoop", "".join(plans)
    )


def test_empty_input_produces_no_fingerprints(spark):
    empty_df = documents(spark, [])
    assert IMATCH.fingerprints(empty_df, IMATCH.lexicon(empty_df)).isEmpty()
