"""Helpers for building small synthetic test corpora."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

COLUMNS = ("doc_id", "text", "lang", "source")
SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo zu".split()
# Column names that the operators use internally.
CONFLICTING_COLUMNS = "row document node root words lines size draw count vector cohort kept spans host rule epoch a.b".split()


def random_text(rng: random.Random, num_words: int) -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def generate_near_duplicates(rng: random.Random, count: int) -> list[str]:
    """Generate a 100-word line followed by ``count - 1`` copies, each with one to ten words replaced."""
    words = random_text(rng, 100).split()
    edits = [
        (),
        *(rng.sample(range(len(words)), rng.randint(1, 10)) for _ in range(count - 1)),
    ]
    return [
        " ".join(
            random_text(rng, 1) if i in positions else word
            for i, word in enumerate(words)
        )
        for positions in edits
    ]


def table(
    spark: SparkSession, rows: Iterable[tuple], **column_types: pa.DataType
) -> DataFrame:
    """Build a DataFrame with the given columns, filling missing trailing values with null."""
    records = [dict(zip(column_types, row, strict=False)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, pa.schema(column_types))
    ).coalesce(3)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from (doc_id, text, lang, source) tuples, with extra columns to test name collisions."""
    return with_conflicting_columns(
        table(
            spark,
            rows,
            doc_id=pa.int64(),
            text=pa.string(),
            lang=pa.string(),
            source=pa.string(),
        )
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("theirs").alias(name) for name in CONFLICTING_COLUMNS))


def edge_case_documents() -> list[tuple]:
    """Return rows with nulls in every column, empty, blank and very long texts, a duplicate row and a duplicate id."""
    rng = random.Random(0)
    duplicate_row = (9005, random_text(rng, 30), "en", "web")
    return [
        (9000, None, "en", "web"),
        (9001, "", None, "web"),
        (9002, " \t\r\n\n", "en", None),
        (9003, "\n".join(random_text(rng, 2_000) for _ in range(20)), "en", "web"),
        (9004, "Ünï 漢字 😀\u00a0x İ\x1cy", None, None),
        duplicate_row,
        duplicate_row,
        (9005, random_text(rng, 25), "en", "web"),
        (None, random_text(rng, 20), "en", "web"),
        (None, None, None, None),
    ]


def sorted_rows(rows: DataFrame | Iterable[tuple], *columns: str) -> list[tuple]:
    """Return the rows as sorted tuples for order-independent comparison."""
    rows = rows.select(*columns).collect() if isinstance(rows, DataFrame) else rows
    return sorted(map(tuple, rows), key=repr)


def connected_components(nodes: Iterable, has_edge) -> dict:
    """Map each node to its connected component, as a frozenset, using brute-force pairwise comparison."""
    components = []
    for node in dict.fromkeys(nodes):
        adjacent = [
            component
            for component in components
            if any(has_edge(node, member) for member in component)
        ]
        components = [
            component for component in components if component not in adjacent
        ] + [frozenset({node}).union(*adjacent)]
    return {node: component for component in components for node in component}
