"""Shared helpers for keying documents, tokenizing their text and joining operator results back to the input rows."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    regexp_extract_all,
    struct,
    transform,
    xxhash64,
)

from platewatch.operators.relational import top_n_per_key, lookup

ASCII_WHITESPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(column: str = "text") -> Column:
    """Cast ``column`` to string, replacing null with an empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def split_words(text: Column) -> Column:
    """Split ``text`` into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``.

    An expression referenced directly inside a higher-order array function would be re-evaluated for each element.
    """
    return transform(array(value), lambda bound: func(bound))[0]


def document_key(
    doc_id: Column | None = None, text_hash: Column | None = None
) -> Column:
    """Build the ``document`` key from an id and a text hash, which distinguishes rows with null or duplicate ids.

    Keys sort by id, with nulls last.
    """
    doc_id = col("doc_id") if doc_id is None else doc_id
    text_hash = xxhash64(text_or_empty()) if text_hash is None else text_hash
    key = struct(
        doc_id.isNull().alias("lacks_id"),
        doc_id.alias("doc_id"),
        text_hash.alias("text_hash"),
    )
    return key.alias("document")


def pack_rows(docs: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Pack each row into a ``row`` struct so that its column names cannot collide with ``extra_columns``."""
    return docs.select(struct("*").alias("row"), *extra_columns)


def deduplicate_and_join(docs: DataFrame, decisions: DataFrame, how: str) -> DataFrame:
    """Deduplicate ``docs`` by ``document`` and join the packed rows to ``decisions``.

    Among duplicates, keep the row whose columns other than ``text`` sort first when cast to a string.
    """
    # Use exactly the same join key type on both sides to avoid a second shuffle of the texts.
    key = document_key().cast(decisions.schema["document"].dataType).alias("document")
    deduplicated = top_n_per_key(
        pack_rows(docs, key),
        ["document"],
        [col("row").dropFields("text").cast("string")],
    )
    return deduplicated.join(decisions, "document", how)


def exclude_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with ``rejected`` on ``document`` and any other ``rejected`` columns, leaving rows unchanged."""
    extra_keys = [column for column in rejected.columns if column != "document"]
    return lookup(
        pack_rows(docs, document_key(), *extra_keys),
        rejected,
        rejected.columns,
        "left_anti",
    ).select("row.*")
