"""Detect benchmark contamination by finding passages of benchmark items in documents."""

from collections.abc import Iterable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat_ws,
    explode,
    flatten,
    get,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
    zip_with,
)

from platewatch.llm.documents import bind, document_key, exclude_documents
from platewatch.llm.scanning import Reader, scan_texts
from platewatch.llm.workspace import Workspace
from platewatch.llm.wu_manber import WuManber, expand_ranges
from platewatch.operators.relational import union_all

WINDOW_WORDS = 10
# Size of the word hashes searched for in one pass over the corpus, equivalent to about 55 MB of text. Including its
# search tables, a shard uses about four times this much memory in each worker.
SHARD_BYTES = 72 * 2**20
# Long items are split into overlapping chunks of this many windows to keep the shards balanced.
_WINDOWS_PER_CHUNK = 4_096

# Lowercases A-Z and replaces non-alphanumeric ASCII characters with spaces. Multi-byte characters are unchanged.
_NORMALIZATION_TABLE = bytes(
    code if code > 0x7F or chr(code).isalnum() else 0x20 for code in range(256)
).lower()
_MATCHES_SCHEMA = "n_words bigint, spans array<struct<start bigint, end bigint>>, item_ids array<string>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_words``, matched word ``spans``, ``n_hit`` and sorted ``item_ids``.

    ``benchmark`` has ``item_id`` and ``text`` columns. A word matches if it is part of an occurrence of
    ``window_words`` consecutive words of an item, or of an entire shorter item. ASCII case and punctuation are ignored.
    Items without words match nothing; items with a null id match but are not listed. Rows with the same id and text
    are deduplicated, and ``document`` is their key. Words are compared by 64-bit hash. A text of any length is
    searched in full, using memory proportional to its length.

    A benchmark of any size is split into shards of about ``shard_bytes``, each requiring one pass over the texts.
    """
    texts = docs.select(document_key(), "text")
    scratch = Workspace(docs.sparkSession, "contamination")
    chunks = scratch.keep(_pieces(benchmark, window_words))
    total_bytes = (
        chunks.agg(
            F.sum(8 * size("words") + octet_length(concat_ws("", "item_id")))
        ).first()[0]
        or 0
    )
    num_shards = total_bytes // shard_bytes + 1

    shard_matches = []
    for shard_id in range(num_shards):
        shard = chunks.where(
            pmod(xxhash64("words", "item_id"), lit(num_shards)) == shard_id
        )
        index = docs.sparkSession.sparkContext.broadcast(
            _build_index(shard.toArrow(), window_words)
        )
        shard_matches.append(
            scratch.keep(
                scan_texts(texts, _MATCHES_SCHEMA, partial(_make_search_reader, index))
            )
        )
        index.destroy()

    merged = (
        union_all(shard_matches)
        .groupBy("document")
        .agg(
            F.max("n_words").alias("n_words"),
            _merge_spans(flatten(collect_set("spans"))).alias("spans"),
            sort_array(array_distinct(flatten(collect_set("item_ids")))).alias(
                "item_ids"
            ),
        )
    )
    n_hit = aggregate(
        "spans",
        lit(0).cast("bigint"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return merged.select(
        "document.doc_id",
        "n_words",
        "spans",
        n_hit.alias("n_hit"),
        "item_ids",
        "document",
    )


def remove_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return the rows of ``docs``, unchanged, for which ``find_contamination`` finds no match."""
    matches = find_contamination(docs, benchmark, window_words)
    return exclude_documents(docs, matches.where(col("n_hit") > 0).select("document"))


def _hash_words(text: bytes) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, text.translate(_NORMALIZATION_TABLE).split()),
        np.uint64,
    )


def _pieces(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Split each item's hashed ``words`` into deduplicated chunks that together cover all of its windows."""

    def chunk_texts(texts: list[bytes]) -> Iterable[tuple[list[np.ndarray]]]:
        for words in map(_hash_words, texts):
            starts = (
                range(0, max(len(words) - window_words, 0) + 1, _WINDOWS_PER_CHUNK)
                if len(words)
                else ()
            )
            yield (
                [
                    words[start : start + _WINDOWS_PER_CHUNK + window_words - 1].view(
                        np.int64
                    )
                    for start in starts
                ],
            )

    items = benchmark.select(col("item_id").cast("string"), "text")
    chunks = scan_texts(items, "pieces array<array<bigint>>", lambda: chunk_texts)
    return chunks.select(explode("pieces").alias("words"), "item_id").distinct()


def _build_index(
    chunks: pa.Table, window_words: int
) -> tuple[pa.ChunkedArray, np.ndarray, list[tuple]]:
    """Return each chunk's item id and offset in the flattened words, and the search tables for each window width."""
    words = pc.list_flatten(chunks["words"]).to_numpy().view(np.uint64)
    lengths = pc.list_value_length(chunks["words"]).to_numpy()
    offsets = lengths.cumsum() - lengths
    widths = np.minimum(lengths, window_words)
    tables = []
    for width in np.unique(widths).tolist():
        starts = expand_ranges(
            offsets[widths == width], (offsets + lengths - width + 1)[widths == width]
        )[1].astype(np.int32)
        tables.append(tuple(WuManber.build(words, starts, width)))
    return chunks["item_id"], offsets, tables


def _make_search_reader(index: Broadcast[tuple]) -> Reader:
    item_ids, chunk_offsets, tables = index.value

    def search_texts(
        texts: list[bytes],
    ) -> Iterable[tuple[int, list[tuple[int, int]], list[str]]]:
        # Search all texts in one pass, ending each with a sentinel word that occurs in no window.
        hashed_texts = list(map(_hash_words, texts))
        words = np.concatenate(
            [
                part
                for hashes in hashed_texts
                for part in (hashes, np.zeros(1, np.uint64))
            ]
        )
        text_offsets = np.cumsum([0, *(len(hashes) + 1 for hashes in hashed_texts)])
        is_match = np.zeros(len(words), bool)
        spans = [[] for _ in texts]
        matched_items = [set() for _ in texts]

        for searcher in map(WuManber._make, tables):
            positions, patterns = searcher.search(words)
            for offset in range(searcher.width):
                is_match[positions + offset] = True
            text_indices, patterns = np.unique(
                [text_offsets.searchsorted(positions, "right") - 1, patterns], axis=1
            )
            unique_text_indices, group_starts = np.unique(
                text_indices, return_index=True
            )
            for text_index, text_patterns in zip(
                unique_text_indices, np.split(patterns, group_starts)[1:], strict=True
            ):
                window_starts = searcher.starts[
                    expand_ranges(
                        searcher.heads[text_patterns], searcher.heads[text_patterns + 1]
                    )[1]
                ]
                chunk_indices = np.unique(
                    chunk_offsets.searchsorted(window_starts, "right") - 1
                )
                matched_items[text_index].update(
                    item_ids.take(chunk_indices).drop_null().to_pylist()
                )

        for start, end in np.flatnonzero(np.diff(is_match, prepend=False)).reshape(
            -1, 2
        ):
            text_index = text_offsets.searchsorted(start, "right") - 1
            spans[text_index].append(
                (start - text_offsets[text_index], end - text_offsets[text_index])
            )
        return zip(
            map(len, hashed_texts), spans, map(sorted, matched_items), strict=True
        )

    return search_texts


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans.

    With starts and ends sorted independently, there is a gap wherever a start is greater than the previous end.
    """

    def merge(bounds: Column) -> Column:
        starts, ends = bounds[0], bounds[1]
        merged_starts = F.filter(
            starts, lambda start, i: coalesce(start > get(ends, i - 1), lit(True))
        )
        merged_ends = F.filter(
            ends, lambda end, i: coalesce(get(starts, i + 1) > end, lit(True))
        )
        return zip_with(
            merged_starts,
            merged_ends,
            lambda start, end: struct(start.alias("start"), end.alias("end")),
        )

    return bind(array(sort_array(spans["start"]), sort_array(spans["end"])), merge)
