"""Near-duplicate document detection using SimHash with Golay-code blocking keys.

Each fingerprint is split into three segments. At a Hamming distance of up to two, one segment is equal and the next
is close enough to share a Golay codeword; at up to five, two segments each share a codeword. Blocking keys built
from pairs of segments therefore match every pair of fingerprints within the distance, with few false positives.
"""

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    bit_count,
    col,
    size,
    split,
    transform,
    xxhash64,
)

from platewatch.llm import golay
from platewatch.llm.documents import (
    document_key,
    deduplicate_and_join,
    text_or_empty,
    exclude_documents,
)
from platewatch.llm.linking import linked_components, find_shared_buckets
from platewatch.llm.scanning import scan_texts
from platewatch.llm.union_find import find_roots
from platewatch.llm.workspace import Workspace
from platewatch.operators.relational import lookup, anti_join

HASH_SEED = 42
# The (bit offset, width) of each segment.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
MAX_DISTANCE = 2 * golay.TOLERATED_BITS + 1
_VOTE_BATCH_SIZE = 2**15


def near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return ``doc_id``, a bigint ``fingerprint`` and ``component_id``, the lowest ID in the connected component.

    Fingerprints are linked if their Hamming distance is at most ``max_distance``. Texts without words hash to zero.
    Duplicate rows are preserved; ``component_id`` is null only if every ID in the component is null.
    """
    members = _assign_clusters(docs, shingle_words, max_distance)
    component_ids = members.groupBy("root").agg(
        F.min("document.doc_id").alias("component_id")
    )
    labelled = lookup(members, component_ids, ["root"])
    return labelled.select(
        "document.doc_id", col("node").alias("fingerprint"), "component_id"
    )


def remove_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one unchanged row per ``near_duplicates`` component: the one with the lowest ID, nulls last."""
    canonical = (
        _assign_clusters(docs, shingle_words, max_distance)
        .groupBy("root")
        .agg(F.min("document").alias("document"))
    )
    return deduplicate_and_join(docs, canonical, "left_semi").select("row.*")


def deduplicate_by_original_text(
    docs: DataFrame, originals: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Among ``docs`` whose ``originals`` are near duplicates, keep only the lowest ID. Other rows are unchanged.

    Once shared lines are removed, duplicates are no longer similar. A row's original has the same ID and contains all
    its lines; rows without an original are kept. Identical rows are kept or dropped together.
    """
    line_hashes = transform(split(text_or_empty(), "\n"), lambda line: xxhash64(line))
    clusters = _assign_clusters(originals, shingle_words, max_distance).distinct()
    original_lines = clusters.join(
        originals.select(document_key(), line_hashes.alias("had")).distinct(),
        "document",
    )
    current_lines = docs.select(
        document_key(), "doc_id", line_hashes.alias("has")
    ).distinct()
    joined = current_lines.join(
        original_lines.select("document.doc_id", "had", "root"), "doc_id"
    )

    scratch = Workspace(docs.sparkSession, "former-duplicates")
    matched = scratch.keep(
        joined.where(size(array_except("has", "had")) == 0).select("document", "root")
    )
    canonical = matched.groupBy("root").agg(F.min("document").alias("document"))
    return exclude_documents(
        docs,
        scratch.keep(anti_join(matched.select("document"), canonical, ["document"])),
    )


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the signed 64-bit SimHash: a bitwise majority vote over the shingles' XXH64 hashes.

    Only ASCII letters are lowercased. A text with fewer than ``shingle_words`` words is a single shingle.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join,
        zip(*(islice(words, start, None) for start in range(width)), strict=False),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )
    votes = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _VOTE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _VOTE_BATCH_SIZE].view(np.uint8))
        votes += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * votes > len(hashes)).tobytes(), "little", signed=True
    )


def cluster_fingerprints(
    fingerprints: DataFrame, max_distance: int, scratch: Workspace
) -> DataFrame:
    """Build the union-find forest of the distinct fingerprints in the ``node`` column."""
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(
            f"Golay keys over three segments find distances from 0 to {MAX_DISTANCE}."
        )

    def generate_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _generate_blocking_keys(batch["node"].to_numpy(), max_distance)

    def verify(pairs: DataFrame) -> DataFrame:
        return pairs.where(
            bit_count(col("pivot").bitwiseXOR(col("node"))) <= max_distance
        )

    keyed = (
        fingerprints.select("node")
        .distinct()
        .mapInArrow(generate_keys, "bucket bigint, node bigint")
    )
    return linked_components(find_shared_buckets(keyed, scratch), verify, scratch)


def _assign_clusters(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``document`` key, its fingerprint as ``node``, and its cluster's ``root``."""

    def compute_fingerprints(texts: list[bytes]) -> list[tuple[int]]:
        return [(fingerprint(text, shingle_words),) for text in texts]

    with Workspace(docs.sparkSession, "fingerprints") as scratch:
        fingerprints = scratch.keep(
            scan_texts(
                docs.select(document_key(), "text"),
                "node bigint",
                lambda: compute_fingerprints,
            )
        )
        forest = cluster_fingerprints(fingerprints, max_distance, scratch)
        return Workspace(docs.sparkSession, "near-duplicates").keep(
            find_roots(fingerprints, forest)
        )


def _generate_blocking_keys(
    fingerprints: np.ndarray, max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield blocking keys that pack a segment's index, its value or a codeword, and a codeword of the next segment."""
    segments = [
        (fingerprints >> offset) & ((1 << width) - 1) for offset, width in SEGMENTS
    ]
    indices = [golay.find_neighbor_indices(segment) for segment in segments]
    prefixes = (
        [segment[:, None] for segment in segments]
        if max_distance <= golay.TOLERATED_BITS
        else indices
    )
    for segment_index, prefix in enumerate(prefixes):
        first = prefix[:, :, None]
        second = indices[(segment_index + 1) % len(SEGMENTS)][:, None, :]
        is_valid = (first >= 0) & (second >= 0)
        keys = (segment_index << golay.WORD_BITS | first) << golay.WORD_BITS | second
        yield pa.record_batch(
            {"bucket": keys[is_valid], "node": fingerprints[is_valid.nonzero()[0]]}
        )
