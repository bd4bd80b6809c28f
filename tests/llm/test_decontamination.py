import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from platewatch.llm.decontamination import (
    SHARD_BYTES,
    find_contamination,
    remove_contaminated,
)
from platewatch.llm.wu_manber import WuManber
from tests.llm.corpus import (
    sorted_rows,
    documents,
    edge_case_documents,
    random_text,
    table,
)

WORD_STRATEGY = st.sampled_from([1, 2**40, 2**64 - 1])


def make_benchmark_df(spark, items):
    return table(spark, items, item_id=pa.int64(), text=pa.string())


def find_occurrences(patterns, words):
    for width in set(map(len, patterns)):
        pattern_array = np.array(
            [pattern for pattern in patterns if len(pattern) == width] * 2, np.uint64
        )
        searcher = WuManber.build(
            pattern_array.ravel(), np.arange(len(pattern_array)) * width, width
        )
        for position, pattern in zip(
            *searcher.search(np.array(words, np.uint64)), strict=True
        ):
            yield position, tuple(
                pattern_array[
                    searcher.starts[searcher.heads[pattern]] // width
                ].tolist()
            )


def tokenize(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )


def reference_contamination(text, items):
    words = tokenize(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item in ((item_id, tokenize(item)) for item_id, item in items):
        width = min(len(item), 10)
        ngrams = {
            tuple(item[start : start + width]) for start in range(len(item) - width + 1)
        }
        for start in range(len(words)):
            if width and tuple(words[start : start + width]) in ngrams:
                hit_positions |= set(range(start, start + width))
                item_ids.add(item_id)
    return len(words), len(hit_positions), sorted(map(str, item_ids - {None}))


@settings(max_examples=500, deadline=None)
@given(
    st.sets(st.lists(WORD_STRATEGY, min_size=1, max_size=9).map(tuple)),
    st.lists(WORD_STRATEGY, max_size=80).map(tuple),
)
def test_search_finds_every_occurrence_once(patterns, words):
    expected = [
        (i, pattern)
        for i in range(len(words))
        for pattern in patterns
        if words[i : i + len(pattern)] == pattern
    ]
    assert sorted(find_occurrences(patterns, words)) == sorted(expected)


def test_search_finds_occurrences_across_segments_of_long_text():
    rng = random.Random(1)
    words = tuple(rng.choices(range(1, 9), k=5_000))
    patterns = {words[i : i + 10] for i in range(0, 4_990, 23)}
    expected = [
        (i, words[i : i + 10])
        for i in range(len(words))
        if words[i : i + 10] in patterns
    ]
    assert sorted(find_occurrences(patterns, words)) == expected


def test_long_item_matches_across_chunks_and_shards(spark):
    words = random_text(random.Random(3), 10_000).split()
    rows = [
        (start, " ".join(words[start : start + 10]))
        for start in (*range(4_080, 4_110), 9_990)
    ]
    result_df = find_contamination(
        documents(spark, rows),
        make_benchmark_df(spark, [(1, " ".join(words))]),
        shard_bytes=50_000,
    )
    assert sorted_rows(result_df, "n_hit", "item_ids") == [(10, ["1"])] * len(rows)


@pytest.mark.parametrize("shard_bytes", [SHARD_BYTES, 2_000])
def test_contamination_matches_brute_force_with_one_or_many_shards(spark, shard_bytes):
    rng = random.Random(2)
    items = [(i + 7, random_text(rng, rng.choice([3, 9, 10, 30]))) for i in range(12)]
    items += [(90, None), (91, "?!"), (None, "Ünï 漢字"), items[0], (92, items[1][1])]
    rows = edge_case_documents()
    for doc_id in range(60):
        excerpts = [
            rng.choice(items[:12])[1].split()[rng.choice([0, 0, 1, 15]) :]
            for _ in range(2)
        ]
        rows.append(
            (
                doc_id,
                f"{', '.join(excerpts[0]).upper()} {random_text(rng, doc_id % 3)} {'_'.join(excerpts[1])}",
            )
        )

    result_df = find_contamination(
        documents(spark, rows), make_benchmark_df(spark, items), shard_bytes=shard_bytes
    )
    expected = [
        (doc_id, *reference_contamination(text, items))
        for doc_id, text in {row[:2] for row in rows}
    ]
    assert sorted_rows(
        result_df, "doc_id", "n_words", "n_hit", "item_ids"
    ) == sorted_rows(expected)
    assert sum(row[2] > 0 for row in expected) > 30


def test_empty_benchmark_removes_nothing(spark):
    docs_df = documents(spark, edge_case_documents())
    assert sorted_rows(
        remove_contaminated(docs_df, make_benchmark_df(spark, [])), "*"
    ) == sorted_rows(docs_df, "*")
