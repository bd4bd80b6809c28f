import random
import struct
from collections import Counter

import pyarrow as pa
import pytest
import xxhash

from platewatch.llm.mixing import SourceMixer, water_fill
from tests.llm.corpus import (
    sorted_rows,
    documents,
    edge_case_documents,
    random_text,
    table,
)


@pytest.mark.parametrize(
    ("sources", "budget", "targets"),
    [
        ([(100, 1.0), (100, 3.0)], 1, [50, 150]),
        # The first source's excess pushes the second over its own cap.
        ([(10, 5.0), (100, 2.0), (890, 1.0)], 1, [30, 300, 670]),
        (
            [(0, 5.0), (10, 0.0), (20, None), (30, -1.0), (40, 1.0)],
            1,
            [0, 0, 0, 0, 100],
        ),
        ([(10, 1.0), (20, 9.0)], 5, [30, 60]),
        ([], 1, []),
    ],
)
def test_excess_weight_is_redistributed_until_no_source_exceeds_its_cap(
    spark, sources, budget, targets
):
    targets_df = water_fill(
        table(spark, sources, source_size=pa.int64(), weight=pa.float64()),
        budget,
        max_epochs=3,
    )
    assert [
        row.target for row in targets_df.orderBy("source_size", "weight").collect()
    ] == pytest.approx(targets)


def test_sources_meet_targets_within_half_a_document_regardless_of_partitioning(spark):
    rng = random.Random(14)
    sources = (
        ["hot"] * 300 + ["books"] * 90 + ["tiny"] * 3 + [None] * 80 + ["unweighted"] * 9
    )
    rows = [
        (n, random_text(rng, rng.randint(1, 40)), "en", source)
        for n, source in enumerate(sources)
    ]
    docs_df = documents(spark, rows)
    weights = [
        ("hot", 1),
        ("books", 1),
        ("books", 1),
        ("tiny", 5),
        (None, 2),
        ("absent", 9),
    ]
    weights = table(spark, weights, source=pa.string(), weight=pa.int32())

    mixer = SourceMixer(docs_df, weights)
    report = mixer.report().collect()
    sampled_sizes = Counter()
    for row in report:
        sampled_sizes[row.source] += row.taken
        assert (
            0 <= row.copies - int(row.target / row.source_size) <= 1 and row.copies <= 3
        )
    targets = {row.source: row.target for row in report}
    assert all(
        abs(sampled_sizes[source] - target) <= 20 for source, target in targets.items()
    )
    assert (
        targets["books"] == targets[None] == pytest.approx(2 * targets["hot"])
        and targets["unweighted"] == 0
    )
    assert sum(targets.values()) == pytest.approx(sum(row.size for row in report))

    epochs = [(row.doc_id, epoch + 1) for row in report for epoch in range(row.copies)]
    assert sorted_rows(mixer.documents(), "doc_id", "epoch") == sorted_rows(epochs)
    assert sorted_rows(
        SourceMixer(docs_df.repartition(5), weights).report(), "*"
    ) == sorted_rows(report)
    assert sorted_rows(
        SourceMixer(docs_df, weights, seed=1).report(), "*"
    ) != sorted_rows(report)


def reference_sample_copies(rows, target, seed):
    """Yield (doc_id, copies) for one source, sampling full epochs first and then the remainder in hash order."""

    def sampling_hash(row):
        digest = 42
        for part in (
            struct.pack("<i", seed),
            struct.pack("<q", row[0]),
            row[1].encode(),
        ):
            digest = xxhash.xxh64_intdigest(part, digest)
        return digest

    sizes = {
        doc_id: len(text.split())
        for doc_id, text, *_ in sorted(rows, key=sampling_hash)
    }
    epochs, remainder = divmod(target, sum(sizes.values()))
    for doc_id, size in sizes.items():
        yield doc_id, int(epochs) + (2 * remainder >= size)
        remainder -= size


def test_copy_counts_match_reference_implementation(spark):
    rng = random.Random(15)
    weights = {"hot": 1, "books": 2, "tiny": 5, None: 2}
    sources = rng.choices(list(weights), [60, 15, 1, 24], k=3_000)
    rows = [
        (n, random_text(rng, rng.randint(1, 40)), "en", source)
        for n, source in enumerate(sources)
    ]
    weights_df = table(spark, weights.items(), source=pa.string(), weight=pa.int32())
    report = SourceMixer(documents(spark, rows), weights_df, seed=7).report().collect()
    targets = {row.source: row.target for row in report}
    expected_samples = (
        reference_sample_copies(
            [row for row in rows if row[3] == source], targets[source], 7
        )
        for source in weights
    )
    assert sorted_rows((row.doc_id, row.copies) for row in report) == sorted_rows(
        entry for sample in expected_samples for entry in sample
    )


def test_report_includes_every_edge_case_row(spark):
    weights_df = table(
        spark, [("web", 1), (None, 1)], source=pa.string(), weight=pa.int32()
    )
    report_df = SourceMixer(
        documents(spark, edge_case_documents()), weights_df
    ).report()
    expected = [
        (doc_id, len((text or "").encode().split()))
        for doc_id, text, *_ in edge_case_documents()
    ]
    assert sorted_rows(report_df, "doc_id", "size") == sorted_rows(expected)
