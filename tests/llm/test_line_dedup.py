import random
import re
from functools import cache
from itertools import combinations
from string import ascii_letters

import pyarrow as pa
import xxhash
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, shiftright

from platewatch.llm import linking
from platewatch.llm.documents import document_key
from platewatch.llm.line_dedup import (
    LineSimilarity,
    _passes_bitmap_filter,
    _build_parity_bitmaps,
    _select_prefix_shingles,
    _compute_minhash_buckets,
    deduplicate_lines,
)
from platewatch.llm.workspace import Workspace
from platewatch.session import SEGMENT_ROWS, settings
from tests.llm.corpus import (
    sorted_rows,
    connected_components,
    documents,
    generate_near_duplicates,
    edge_case_documents,
    random_text,
    table,
)


@cache
def shingles(line):
    return {line[start : start + 8] for start in range(max(len(line) - 7, 1))}


def jaccard(first, second):
    n_shared = len(shingles(first) & shingles(second))
    return n_shared / (len(shingles(first)) + len(shingles(second)) - n_shared)


def reference_line_dedup(rows):
    sorted_docs = sorted(
        {row[:2] for row in rows}, key=lambda row: (row[0] is None, row[0] or 0)
    )
    lines = [
        line
        for _, text in sorted_docs
        for line in (text or "").split("\n")
        if line.strip(" \t\r")
    ]
    component_by_line = connected_components(
        lines, lambda first, second: jaccard(first, second) >= 0.8
    )
    seen = set()
    for doc_id, text in sorted_docs:
        retained_lines, n_removed = [], 0
        for line in (text or "").split("\n"):
            if line in component_by_line and component_by_line[line] in seen:
                n_removed += 1
            else:
                retained_lines.append(line)
                seen.add(component_by_line.get(line))
        yield doc_id, text and "\n".join(retained_lines), n_removed


def test_keeps_one_line_per_component_matching_brute_force(spark):
    rng = random.Random(10)
    base_text = random_text(rng, 200)
    footer = random_text(rng, 30)
    # Adjacent lines in the chain are similar, but the first and last do not overlap.
    chain = [base_text[start : start + 200] for start in range(0, 400, 5)]
    variants = [f"{footer} {i}" for i in range(150)]
    dissimilar = [f"{footer[:70]} {random_text(rng, 12)}" for _ in range(80)]
    lines = [*chain, *variants, *dissimilar, *[footer, "", " \r", "ok", "😀é"] * 40]
    rng.shuffle(lines)
    rows = [
        *edge_case_documents(),
        *((n, "\n".join(lines[n::100])) for n in range(100)),
        (None, footer),
    ]
    assert sorted_rows(
        deduplicate_lines(documents(spark, rows)), "doc_id", "text", "n_removed"
    ) == sorted_rows(reference_line_dedup(rows))


def test_detects_pairs_just_above_threshold_and_none_below(spark):
    rng = random.Random(11)
    originals = [random_text(rng, 40)[:100] for _ in range(600)]
    pairs = [
        (line, line[: 90 - n % 2] + "ABCDEFGHIJK"[: 10 + n % 2])
        for n, line in enumerate(originals)
    ]
    removed_counts = dict(
        sorted_rows(
            deduplicate_lines(documents(spark, enumerate(map("\n".join, pairs)))),
            "doc_id",
            "n_removed",
        )
    )

    above_threshold = {n for n, pair in enumerate(pairs) if jaccard(*pair) >= 0.8}
    detected = {n for n, count in removed_counts.items() if count}
    assert 250 < len(above_threshold) < 350 and detected <= above_threshold
    assert (
        len(detected) / len(above_threshold) > 0.98
        and LineSimilarity().recall(0.8) > 0.99
    )


def test_detects_short_and_repetitive_lines_at_threshold(spark):
    rng = random.Random(12)
    prefixes = [
        "".join(rng.choices(ascii_letters, k=7 + 4 * (n % 10 + 1)))
        for n in range(1_000)
    ]
    short = [
        (prefix, prefix + "0123456789"[: (len(prefix) - 7) // 4])
        for prefix in prefixes[:500]
    ]
    repetitive = [
        (prefix * 40, prefix * 2 + "0123456789"[: len(prefix) // 4])
        for prefix in prefixes[500:]
    ]
    assert all(0.8 <= jaccard(*pair) < 0.85 for pair in short + repetitive)

    rows = enumerate(map("\n".join, short + repetitive))
    removed_counts = [
        count
        for _, count in sorted(
            sorted_rows(
                deduplicate_lines(documents(spark, rows)), "doc_id", "n_removed"
            )
        )
    ]
    assert (
        max(removed_counts) == 1
        and sum(removed_counts[:500]) > 490
        and sum(removed_counts[500:]) > 490
    )


def test_bitmap_filter_passes_similar_lines_of_any_length_and_rejects_dissimilar(spark):
    rng = random.Random(13)
    similarity = LineSimilarity()

    def random_letters(count):
        return "".join(rng.choices(ascii_letters, k=count))

    prefixes = {
        suffix_len: random_letters(7 + 4 * suffix_len)
        for suffix_len in (1, 2, 5, 20, 100, 500, 5_000)
    }
    similar = [
        (prefix, prefix + random_letters(suffix_len))
        for suffix_len, prefix in prefixes.items()
    ]
    dissimilar = [
        (prefixes[20] + random_letters(80), prefixes[20] + random_letters(80))
        for _ in range(5)
    ]
    assert all(jaccard(*pair) == 0.8 for pair in similar)

    rows = enumerate(line for pair in similar + dissimilar for line in pair)
    lines_df = table(spark, rows, node=pa.int64(), line=pa.string())
    bitmaps_df = _build_parity_bitmaps(lines_df, similarity, lines_df.select("node"))
    pairs_df = bitmaps_df.groupBy(shiftright("node", 1).alias("pair")).agg(
        collect_list("sketch").alias("both")
    )
    passed_df = pairs_df.where(
        _passes_bitmap_filter(similarity, col("both")[0], col("both")[1])
    )
    assert sorted_rows(passed_df, "pair") == [(pair,) for pair in range(len(similar))]


def test_similar_lines_share_a_prefix_shingle_that_one_of_them_leads(spark):
    rng = random.Random(14)
    similarity = LineSimilarity()
    base_text = random_text(rng, 40)
    texts = list(
        {
            base_text[(start := rng.randrange(30)) : start + rng.randint(8, 90)]
            for _ in range(300)
        }
    )
    lines_df = table(spark, enumerate(texts), node=pa.int64(), line=pa.string())
    prefix_buckets, lead_buckets = ([set() for _ in texts] for _ in range(2))
    for bucket, node, is_lead in _select_prefix_shingles(
        lines_df, similarity, lines_df.select("node")
    ).collect():
        prefix_buckets[node].add(bucket)
        lead_buckets[node].update([bucket] * is_lead)

    similar = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if jaccard(texts[a], texts[b]) >= 0.8
    ]
    assert len(similar) > 500 and all(
        lead_buckets[a] & prefix_buckets[b] or lead_buckets[b] & prefix_buckets[a]
        for a, b in similar
    )


def test_comparisons_per_line_are_bounded_for_templated_lines(spark, monkeypatch):
    rng = random.Random(15)
    comparison_counts = []
    original_pivot_pairs = linking._pivot_pairs

    def spy_pivot_pairs(members_df):
        comparison_counts.append(original_pivot_pairs(members_df).count())
        return original_pivot_pairs(members_df)

    monkeypatch.setattr(linking, "_pivot_pairs", spy_pivot_pairs)
    prefix = "".join(rng.choices(ascii_letters, k=120))
    dissimilar = [
        prefix + "".join(rng.choices(ascii_letters, k=30)) for _ in range(4_000)
    ]
    near_duplicates = [line[:-10] + "0123456789" for line in dissimilar[:50]]
    result_df = deduplicate_lines(
        documents(spark, enumerate(dissimilar + near_duplicates))
    )
    assert sorted_rows(result_df.where("n_removed > 0"), "doc_id") == [
        (4_000 + i,) for i in range(50)
    ]
    assert sum(comparison_counts) < 400 * len(dissimilar)


def test_large_near_duplicate_cluster_is_not_recompared_per_shared_shingle(
    spark, monkeypatch
):
    max_comparisons_per_pair = []
    original_pivot_pairs = linking._pivot_pairs

    def spy_pivot_pairs(members_df):
        pair_counts_df = (
            original_pivot_pairs(members_df)
            .groupBy("first.node", "second.node")
            .count()
        )
        max_comparisons_per_pair.append(
            pair_counts_df.agg(F.max("count")).first()[0] or 0
        )
        return original_pivot_pairs(members_df)

    monkeypatch.setattr(linking, "_pivot_pairs", spy_pivot_pairs)
    monkeypatch.setattr(linking, "CROWD_PIVOTS", 8)
    rows = list(enumerate(generate_near_duplicates(random.Random(16), 500)))
    assert sorted_rows(
        deduplicate_lines(documents(spark, rows)), "doc_id", "text", "n_removed"
    ) == sorted_rows(reference_line_dedup(rows))
    assert (
        len(max_comparisons_per_pair) > 1
        and max(max_comparisons_per_pair) <= LineSimilarity().bands
    )


def test_pair_comparison_keeps_codegen_methods_within_jit_limit(spark, monkeypatch):
    conf_key = "spark.sql.codegen.hugeMethodLimit"
    observed_limits = []
    original_limit = spark.conf.get(conf_key)

    def spy_linked_components(*args):
        observed_limits.append(int(spark.conf.get(conf_key)))
        return linking.linked_components(*args)

    monkeypatch.setattr(
        "platewatch.llm.line_dedup.linked_components", spy_linked_components
    )
    assert sorted_rows(
        deduplicate_lines(documents(spark, [(1, "ok\nok")])), "text"
    ) == [("ok",)]
    assert max(observed_limits) <= 8_000 and spark.conf.get(conf_key) == original_limit


class SpyWorkspace(Workspace):
    def __init__(self, spark):
        super().__init__(spark, "watched")
        self.plans, self.counts = [], []

    def keep(self, rows):
        materialized_df = super().keep(rows)
        self.plans.append(rows._jdf.queryExecution().executedPlan().toString())
        self.counts.append(materialized_df.count())
        return materialized_df


def reference_lsh_buckets(line):
    hashes = [
        xxhash.xxh64_intdigest(shingle.encode("utf-32-be"), 42)
        for shingle in shingles(line)
    ]
    for band in range(10):
        bucket = xxhash.xxh64_intdigest(band.to_bytes(4, "little"), 42)
        for rotation in (0, 16, 32, 48):
            min_hash = min(
                (value << rotation | value >> 64 - rotation) % 2**64
                ^ 2**64 * band // 10
                for value in hashes
            )
            bucket = xxhash.xxh64_intdigest(
                (min_hash ^ 2**63).to_bytes(8, "little"), bucket
            )
        yield (bucket ^ 2**63) - 2**63


def test_minhash_buckets_match_reference_and_second_pass_is_mostly_repetitive_lines(
    spark,
):
    rng = random.Random(17)
    ordinary = [
        "😀é",
        *(
            "".join(rng.choices(ascii_letters, k=size))
            for size in [*range(1, 300), 5_000]
        ),
    ]
    repetitive = [random_text(rng, n_words) * 60 for n_words in range(1, 21)]
    texts_df = documents(spark, enumerate(ordinary + repetitive)).select(
        document_key(), "text"
    )
    with SpyWorkspace(spark) as workspace:
        actual = sorted_rows(
            _compute_minhash_buckets(texts_df, LineSimilarity(), workspace),
            "place.document.doc_id",
            "buckets",
        )
    assert actual == sorted_rows(
        (doc_id, list(reference_lsh_buckets(line)))
        for doc_id, line in enumerate(ordinary + repetitive)
    )
    assert len(repetitive) <= workspace.counts[1] <= len(repetitive) + 3
    assert not re.search("Python|InArrow|Pandas", "".join(workspace.plans))


def test_small_buckets_use_one_shuffle_and_hot_bucket_bypasses_it(spark):
    rows = [
        *((7, node) for node in range(5, 3_000)),
        *((100 + node // 2, node) for node in range(201)),
    ]
    expected = [*((7, node, 5, 2_995) for node in range(5, 3_000))]
    expected += [(100 + node // 2, node, node - node % 2, 2) for node in range(200)]
    with SpyWorkspace(spark) as workspace:
        entries_df = workspace.keep(
            table(spark, rows, bucket=pa.int64(), node=pa.int64())
        )
        for segment_rows in (SEGMENT_ROWS.default, 10):
            with settings(spark, {SEGMENT_ROWS.key: segment_rows}):
                shared_df = linking.find_shared_buckets(entries_df, workspace)
            assert sorted_rows(
                shared_df, "bucket", "node", "pivot", "members"
            ) == sorted_rows(expected)
    _, default_plan, skewed_plan = workspace.plans
    assert default_plan.count("Exchange") == 1
    assert "BroadcastHashJoin" in skewed_plan and re.search(
        r"Filter .*NOT \(?xxhash64\(bucket", skewed_plan
    )
