"""Check the queries' derived columns against pure-Python references on edge-case and empty inputs."""

import hashlib
import os
import re
import subprocess
import sys
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest
import xxhash
from tokenizers import Tokenizer

import platewatch
from platewatch.llm import quality_rules, queries, token_counts
from tests.llm.corpus import (
    sorted_rows,
    documents,
    edge_case_documents,
    table,
    with_conflicting_columns,
)
from tests.llm.test_line_dedup import reference_line_dedup
from tests.llm.test_quality_rules import reference_quality_counts

# Synthetic test data: the address and numbers do not belong to a real person.
PII_TEXT = "é a.b@mail.example, 192.0.2.7 not 1.2.3.999, 4111 1111 1111 1111 or +1 (555) 010-0199"
ROWS = [
    *edge_case_documents(),
    (1, PII_TEXT, "en", "mail"),
    (2, " a" * 512, "en", "mail"),
    (3, " a" * 513, "en", "news"),
]

# Runs every operator that executes Python on the workers, from a directory where they cannot import the package.
WITHOUT_PACKAGE_SCRIPT = """
import importlib.util, sys
sys.path.insert(0, sys.argv[1])
from platewatch.llm import digests, queries
from platewatch.llm.chats.prefix_trie import PrefixTrie
from platewatch.llm.chats.repair import Repair
from platewatch.session import build_session

spark, folder = build_session("local[2]", {"spark.sql.shuffle.partitions": "2"}), sys.argv[2]
if spark.sparkContext.range(1).map(lambda _: bool(importlib.util.find_spec("platewatch"))).first():
    sys.exit("installed")
turns = queries.read_table(spark, folder, "conversations")
names = "personal_data benchmark_contamination perplexity_quality document_tokens page_texts near_duplicate_groups"
results = [getattr(queries, name)(spark, folder) for name in names.split()]
results += [Repair(turns, 4).report(), PrefixTrie(turns).nodes(), digests.joined_sha256(turns, "conv_id", "turn", "")]
assert all(rows.collect() for rows in results)
"""


@pytest.fixture(scope="module", params=[ROWS, []], ids=["odd", "empty"])
def corpus(request, spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    documents(spark, request.param).write.parquet(str(data_dir / "documents.parquet"))
    return str(data_dir), [
        (doc_id, text or "", source) for doc_id, text, _, source in request.param
    ]


def test_personal_data(spark, corpus):
    data_dir, rows = corpus
    pii_by_kind = {
        "email": "a.b@mail.example",
        "ip": "192.0.2.7",
        "card": "4111 1111 1111 1111",
        "phone": PII_TEXT[-17:],
    }
    serialized_spans = ",".join(
        f"{kind}:{PII_TEXT.index(value)}:{PII_TEXT.index(value) + len(value)}"
        for kind, value in pii_by_kind.items()
    )
    expected_spans = [
        (doc_id, serialized_spans if text == PII_TEXT else "")
        for doc_id, text, _ in rows
    ]
    actual = queries.personal_data(spark, data_dir).collect()
    expected = [
        (doc_id, *[int(bool(spans))] * 4, hashlib.sha256(spans.encode()).hexdigest())
        for doc_id, spans in expected_spans
    ]
    assert sorted_rows(row[:6] for row in actual) == sorted_rows(expected)
    assert all(row.spans.startswith(dict(expected_spans)[row.doc_id]) for row in actual)


def test_perplexity_quality_without_training_data(spark, corpus):
    data_dir, rows = corpus
    table(
        spark, [], doc_id=pa.int64(), quality=pa.int32(), toxic=pa.int32()
    ).write.parquet(f"{data_dir}/labels.parquet")
    result_df = queries.perplexity_quality(spark, data_dir).selectExpr(
        "doc_id", "round(perplexity)", "threshold", "kept"
    )
    # An untrained model assigns equal probability to all 256 byte values.
    assert sorted_rows(result_df.collect()) == sorted_rows(
        (doc_id, 256.0 if text else None, None, bool(text)) for doc_id, text, _ in rows
    )


def test_quality_outliers(spark, corpus):
    data_dir, rows = corpus
    expected_counts = [
        (doc_id, *reference_quality_counts(text)) for doc_id, text, _ in rows
    ]
    result_df = queries.quality_outliers(spark, data_dir).select(
        "doc_id", *quality_rules.COUNTS, "base_failed", "kept"
    )
    actual = result_df.collect()
    assert sorted_rows(row[:-1] for row in actual) == sorted_rows(
        (*row, row[1] < 10 or 5 * row[-1] > row[1]) for row in expected_counts
    )
    assert {row[-2:] for row in actual} <= {
        (True, False),
        (False, False),
        (False, True),
    }


def test_page_texts(spark, corpus):
    data_dir, rows = corpus
    pages = [
        (doc_id, f"<p>{text}<p hidden>unseen" if text else None)
        for doc_id, text, _ in rows
        if text.isascii()
    ]
    with_conflicting_columns(
        table(spark, pages, page_id=pa.int64(), html=pa.string())
    ).write.parquet(f"{data_dir}/pages.parquet")
    expected = [
        (doc_id, " ".join(text.split())) for doc_id, text, _ in rows if text.isascii()
    ]
    assert sorted_rows(
        queries.page_texts(spark, data_dir), "page_id", "text"
    ) == sorted_rows(expected)


def test_deduplicated_lines(spark, corpus):
    data_dir, rows = corpus
    result_df = queries.deduplicated_lines(spark, data_dir).fillna("", "text")
    assert sorted_rows(result_df, "doc_id", "text", "n_removed") == sorted_rows(
        reference_line_dedup(rows)
    )


def test_document_tokens(spark, corpus):
    data_dir, rows = corpus
    tokenizer = Tokenizer.from_file(
        str(token_counts.get_tokenizer_path(queries.TOKENIZER_FILE))
    )
    expected_counts = [
        (
            row[0],
            len(row[1].encode()),
            len(tokenizer.encode(row[1], add_special_tokens=False)),
        )
        for row in rows
    ]
    actual = sorted_rows(
        queries.document_tokens(spark, data_dir),
        "doc_id",
        "n_bytes",
        "n_tokens",
        "over_limit",
    )
    assert actual == sorted_rows((*row, row[2] > 512) for row in expected_counts)


def test_near_duplicate_groups(spark, corpus):
    def compute_simhash(text):
        words = text.encode().lower().split()
        shingle_starts = range(max(len(words) - 2, 1) if words else 0)
        hashes = [
            xxhash.xxh64_intdigest(b" ".join(words[start : start + 3]), 42)
            for start in shingle_starts
        ]
        return f"{sum(2**bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)):016x}"

    data_dir, rows = corpus
    fingerprints = [(doc_id, compute_simhash(text)) for doc_id, text, _ in rows]
    canonical_ids = {
        fingerprint: doc_id
        for doc_id, fingerprint in sorted(
            (row for row in fingerprints if row[0]), reverse=True
        )
    }
    assert sorted_rows(
        queries.near_duplicate_groups(spark, data_dir), "*"
    ) == sorted_rows((*row, canonical_ids.get(row[1])) for row in fingerprints)


def test_source_mix(spark, corpus):
    data_dir, rows = corpus
    doc_sizes = [
        (doc_id, len(re.findall(r"[^\x20\x09-\x0D]+", text)), source)
        for doc_id, text, source in rows
    ]
    source_sizes = Counter()
    for _, size, source in doc_sizes:
        source_sizes[source] += size
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights, targets = {
        source: (5, 2, 1)[rank % 3] for rank, source in enumerate(sorted_sources)
    }, {}
    while weights:
        budget_per_weight = (source_sizes.total() - sum(targets.values())) / sum(
            weights.values()
        )
        capped_targets = {
            source: 3 * source_sizes[source]
            for source in weights
            if budget_per_weight * weights[source] > 3 * source_sizes[source]
        }
        targets |= capped_targets or {
            source: budget_per_weight * weight for source, weight in weights.items()
        }
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in targets
        }

    actual = queries.source_mix(spark, data_dir).collect()
    expected = [
        (doc_id, size, source_sizes[source], round(float(targets[source]), 3))
        for doc_id, size, source in doc_sizes
    ]
    assert sorted_rows(
        (row.doc_id, row.size, row.source_size, round(row.target, 3)) for row in actual
    ) == sorted_rows(expected)
    assert all(0 <= row.taken <= 3 * row.size for row in actual)


def test_operators_run_without_package_installed_on_workers(data_root, tmp_path):
    command = [
        sys.executable,
        "-c",
        WITHOUT_PACKAGE_SCRIPT,
        Path(platewatch.__file__).parents[1],
        data_root / "sf0.001",
    ]
    env = {name: value for name, value in os.environ.items() if name != "PYTHONPATH"}
    result = subprocess.run(
        command, cwd=tmp_path, env=env, capture_output=True, text=True, timeout=900
    )
    if "installed" in result.stderr.splitlines():
        pytest.skip("The package is installed, so every worker has it.")
    assert result.returncode == 0, result.stderr[-3_000:]
