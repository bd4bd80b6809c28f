import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from platewatch.llm import quality_rules
from platewatch.llm.quality_rules import (
    COUNTS,
    evaluate_quality_rules,
    compute_text_statistics,
)
from platewatch.llm.robust_covariance import MinCovDet, chi_square_quantile
from platewatch.llm.workspace import Workspace
from tests.llm.corpus import (
    sorted_rows,
    documents,
    edge_case_documents,
    random_text,
    table,
)


def reference_quality_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    symbol_count = sum(char in "#*$%&|<>" for char in text)
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_text_statistics_match_reference(spark):
    rng = random.Random(5)
    fragments = ["a ", "a ", "a ", "b\n", "b\n", "é#", "😀 ", "\r\n", "<|>\t"]
    rows = [
        *edge_case_documents(),
        *((n, "".join(rng.choices(fragments, k=n))) for n in range(150)),
        (150, "a a a a a a"),
    ]
    expected = [
        (doc_id, *reference_quality_counts(text or "")) for doc_id, text, *_ in rows
    ]
    assert sorted_rows(
        compute_text_statistics(documents(spark, rows)), "doc_id", *COUNTS
    ) == sorted_rows(expected)


def test_fit_is_robust_to_20_percent_outliers(spark):
    rng = np.random.default_rng(6)
    covariance = np.array([[1, 0.8, 0], [0.8, 1, 0.3], [0, 0.3, 2]])
    inliers = rng.multivariate_normal([0, 0, 0], covariance, 4_000)
    outliers = rng.normal([4, -4, 0], 0.5, (1_000, 3))
    rows = [(1, vector) for vector in (inliers + 10).tolist()] + [
        (2, vector) for vector in [*inliers, *outliers]
    ]
    points_df = table(spark, rows, cohort=pa.int64(), vector=pa.list_(pa.float64()))
    estimator = MinCovDet([0.01] * 3)
    with Workspace(spark, "test") as workspace:
        fits_df = estimator.fit(points_df, workspace)
        clean_fit, contaminated_fit = fits_df.orderBy("cohort").collect()
        distance_table = (
            estimator.distances(points_df.where("cohort = 2"), fits_df)
            .select("vector", "distance")
            .toArrow()
        )

    fitted_covariance = np.linalg.inv(np.reshape(clean_fit.precision, (3, 3)))
    assert clean_fit.center == pytest.approx(
        [10] * 3, abs=0.1
    ) and fitted_covariance == pytest.approx(covariance, abs=0.2)
    assert clean_fit.log_det == pytest.approx(np.linalg.slogdet(fitted_covariance)[1])
    assert contaminated_fit.center == pytest.approx([0] * 3, abs=0.1)
    offsets = np.array(distance_table["vector"].to_pylist()) - contaminated_fit.center
    distances = distance_table["distance"].to_numpy()
    assert distances == pytest.approx(
        np.einsum(
            "ni,ij,nj->n",
            offsets,
            np.reshape(contaminated_fit.precision, (3, 3)),
            offsets,
        )
    )
    assert (distances > chi_square_quantile(0.9999, 3)).sum() == len(outliers)


def test_small_cohort_fits_match_exhaustive_subset_search(spark):
    rng, std_floor = np.random.default_rng(8), 0.01
    cohorts = [
        np.vstack(
            [rng.normal(0, [1, 3], (9, 2)), rng.choice([-90, -60, 50, 80], (3, 2))]
        )
        for _ in range(8)
    ]
    rows = [
        (cohort, vector)
        for cohort, vectors in enumerate(cohorts)
        for vector in vectors.tolist()
    ]
    points_df = table(spark, rows, cohort=pa.int64(), vector=pa.list_(pa.float64()))
    with Workspace(spark, "test") as workspace:
        fits = (
            MinCovDet([std_floor] * 2)
            .fit(points_df, workspace)
            .orderBy("cohort")
            .collect()
        )

    for vectors, fit in zip(cohorts, fits, strict=True):
        best_subset = min(
            map(np.array, combinations(vectors, 9)),
            key=lambda subset: np.linalg.det(np.cov(subset.T)),
        )
        scatter = np.linalg.inv(
            np.reshape(fit.precision, (2, 2))
        ) - std_floor**2 * np.eye(2)
        assert fit.center == pytest.approx(best_subset.mean(axis=0))
        assert scatter / scatter.trace() == pytest.approx(
            np.cov(best_subset.T) / np.cov(best_subset.T).trace(), abs=1e-4
        )


def test_small_cohorts_fall_back_to_language_then_corpus_fit(spark):
    rng = random.Random(9)
    rows = [(0, random_text(rng, rng.randint(30, 300)), "en", "web") for _ in range(80)]
    for doc_id, lang, source in ((1, "en", "new"), (3, "rare", None)):
        rows += [
            (doc_id, random_text(rng, 100), lang, source),
            (doc_id + 1, random_text(rng, 100).upper(), lang, source),
        ]
    result_df = evaluate_quality_rules(documents(spark, rows))
    assert result_df.where("distance IS NULL").isEmpty()
    assert set(sorted_rows(result_df, "doc_id", "kept")) == {
        (0, True),
        (1, True),
        (2, False),
        (3, True),
        (4, False),
    }


def test_outliers_are_detected_per_source(spark):
    rng = random.Random(7)

    def pipe_delimited_text(n_words):
        return random_text(rng, n_words).replace(" ", " | ")

    # Synthetic junk text whose duplicates outnumber the other documents in their source.
    junk_text = pipe_delimited_text(80)
    rows = [
        (1, random_text(rng, rng.randint(30, 300)), "en", "web") for _ in range(60)
    ] + [(2, junk_text, "en", "web")] * 200
    rows += [
        (3, pipe_delimited_text(rng.randint(30, 300)), "en", None) for _ in range(60)
    ]
    rows += [
        (4, random_text(rng, rng.randint(30, 300)), None, f"small {n % 9}")
        for n in range(60)
    ]
    rows += [
        (5, junk_text, None, "small 0"),
        (6, junk_text, "rare", "web"),
        (7, "too short", "en", "web"),
        *edge_case_documents(),
    ]

    results = evaluate_quality_rules(documents(spark, rows)).collect()
    verdicts = {
        (row.doc_id, row.base_failed, row.kept)
        for row in results
        if row.doc_id in (*range(8), 9000)
    }
    assert len(results) == len(rows)
    assert verdicts == {
        (n, n in (7, 9000), n in (1, 3, 4, 6)) for n in (*range(1, 8), 9000)
    }


def test_text_exactly_at_threshold_is_kept(spark, monkeypatch):
    threshold = chi_square_quantile(1 - quality_rules.QualityRules().tail, 6)
    distance = when(
        col("doc_id") == 4, float(np.nextafter(threshold, np.inf))
    ).otherwise(threshold)
    monkeypatch.setattr(quality_rules, "_nested_fits", lambda *_: None)
    monkeypatch.setattr(
        MinCovDet,
        "distances",
        lambda _, df, fits_df: df.withColumn("distance", distance),
    )
    # Boundary cases: 10 vs. 9 words, 10 repeated words out of 50 vs. 49, and a distance just above the threshold.
    word_lists = [
        [*range(10)],
        [*range(9)],
        [*range(45), *range(5)],
        [*range(44), *range(5)],
        [*range(10)],
    ]
    result_df = evaluate_quality_rules(
        documents(spark, enumerate(" ".join(map(str, words)) for words in word_lists))
    )
    assert sorted_rows(result_df, "doc_id", "base_failed", "kept") == [
        (n, n in (1, 3), n in (0, 2)) for n in range(5)
    ]


def test_handles_empty_input(spark):
    assert evaluate_quality_rules(documents(spark, [])).isEmpty()
