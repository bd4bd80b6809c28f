"""Compute streaming digests of texts that are too large to concatenate."""

import hashlib
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

EMPTY_SHA256 = hashlib.sha256().hexdigest()
_BATCH_ROWS = 10_000


def joined_sha256(
    chunks: DataFrame, key: str, order_by: str, separator: str
) -> DataFrame:
    """Return the hex ``sha256`` of each ``key``'s ``text`` chunks, sorted by ``order_by`` and joined by ``separator``.

    SHA-256 cannot be computed in parallel, so all chunks of a key go through one task, streamed a batch at a time.
    """
    schema = StructType([chunks.schema[key]]).add("sha256", "string")
    arrow_schema = to_arrow_schema(schema)
    separator_bytes = separator.encode()

    def compute_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        rows = (
            row
            for batch in batches
            for row in zip(*batch.to_pydict().values(), strict=True)
        )
        for key_value, group in groupby(rows, itemgetter(0)):
            digest = hashlib.sha256(next(group)[1])
            for _, text in group:
                digest.update(separator_bytes + text)
            yield key_value, digest.hexdigest()

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = compute_digests(batches)
        while rows := list(islice(results, _BATCH_ROWS)):
            yield pa.record_batch(
                list(map(list, zip(*rows, strict=True))), schema=arrow_schema
            )

    ordered = chunks.repartition(key).sortWithinPartitions(key, order_by)
    return ordered.select(key, col("text").cast("binary")).mapInArrow(
        hash_partition, schema
    )
