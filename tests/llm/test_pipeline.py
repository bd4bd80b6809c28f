"""Test the queries and pipeline on the sample tables, and the stages on edge-case and empty inputs."""

import random
from collections import Counter

import duckdb
import pytest

import corpus_pipeline
from platewatch.llm import queries, queries_sql
from platewatch.llm.workspace import Workspace
from tests.llm.corpus import (
    COLUMNS,
    sorted_rows,
    documents,
    edge_case_documents,
    random_text,
)
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def sample(data_root):
    return str(data_root / "sf0.001")


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.benchmark_contamination, queries_sql.BENCHMARK_CONTAMINATION),
        (queries.url_verdicts, queries_sql.URL_VERDICTS),
    ],
    ids=["contamination", "urls"],
)
def test_queries_match_reference_sql(spark, sample, query, statement):
    with duckdb.connect() as connection:
        for table_name in ("documents", "benchmark", "pages"):
            connection.read_parquet(f"{sample}/{table_name}.parquet").create_view(
                table_name
            )
        assert_same_rows(
            query(spark, sample), connection.sql(statement).to_arrow_table()
        )


def test_pipeline_output_is_filtered_deduplicated_and_decontaminated(spark, sample):
    output_rows = corpus_pipeline.run(spark, sample).collect()
    text_by_id = {row.doc_id: row.text for row in output_rows}
    quality_by_id = dict(
        queries.read_table(spark, sample, "labels")
        .select("doc_id", "quality")
        .collect()
    )
    label_counts = Counter(quality_by_id.get(doc_id) for doc_id in text_by_id)
    line_counts = Counter(
        line for text in text_by_id.values() for line in text.split("\n")
    )
    benchmark_items = [
        row.text for row in queries.read_table(spark, sample, "benchmark").collect()
    ]

    assert label_counts[1] > 30 and label_counts[0] <= 3
    assert max(line_counts.values()) == 1
    assert not any(
        item in text for item in benchmark_items for text in text_by_id.values()
    )
    assert {row.epoch for row in output_rows} == {1, 2, 3} and all(
        row.n_chars == len(row.text) for row in output_rows
    )


@pytest.mark.parametrize(
    ("stage", "ids"),
    [
        (corpus_pipeline.filter_quality, [9004]),
        (
            corpus_pipeline.deduplicate_lines,
            [9000, 9001, 9002, 9003, 9004, 9005, 9005, None, None],
        ),
        (corpus_pipeline.deduplicate_documents, [9000, 9003, 9004, 9005, 9005, None]),
        (corpus_pipeline.decontaminate, [row[0] for row in edge_case_documents()]),
    ],
)
def test_stages_preserve_schema_and_values_of_retained_edge_case_rows(
    spark, sample, stage, ids
):
    docs_df = documents(spark, edge_case_documents()).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )
    result_df = stage(spark, docs_df, sample)
    rows = sorted_rows(result_df, "*")
    assert result_df.dtypes == docs_df.dtypes and set(rows) <= set(
        sorted_rows(docs_df, "*")
    )
    assert sorted_rows(row[:1] for row in rows) == sorted_rows(
        (doc_id,) for doc_id in ids
    )


def test_near_duplicate_is_fully_removed_after_line_deduplication(spark, tmp_path):
    rng = random.Random(1)
    text_a, text_b = (
        "\n".join(random_text(rng, 200) for _ in range(10)) for _ in range(2)
    )
    rows = [
        (1, text_a),
        (2, f"{text_a}\nposted by user 17"),
        (3, text_b),
        (4, f"{text_b}\nsigned"),
        (5, text_a),
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))

    # Document 3 was filtered out upstream, and doc_id 5 now refers to a different text.
    docs_df = documents(spark, [*rows[:2], rows[3], (5, "all new")])
    docs_df = corpus_pipeline.deduplicate_lines(spark, docs_df, str(tmp_path))
    assert (2, "posted by user 17") in sorted_rows(docs_df, "doc_id", "text")
    deduplicated_df = corpus_pipeline.deduplicate_documents(
        spark, docs_df, str(tmp_path)
    )
    assert sorted_rows(deduplicated_df, "doc_id", "text") == [
        rows[0],
        rows[3],
        (5, "all new"),
    ]


def test_mix_sources_upsamples_edge_case_rows_unchanged(spark, sample):
    mixed_rows = sorted_rows(
        corpus_pipeline.mix_sources(
            spark, documents(spark, edge_case_documents()), sample
        ),
        *COLUMNS,
    )
    assert (
        set(mixed_rows) <= set(edge_case_documents())
        and mixed_rows.count(edge_case_documents()[4]) == 3
    )


def test_all_stages_handle_empty_input(spark, sample):
    docs_df = documents(spark, [])
    with Workspace(spark, "test") as workspace:
        for _, stage in corpus_pipeline.STAGES:
            docs_df = workspace.keep(stage(spark, docs_df, sample))
        assert docs_df.isEmpty()
