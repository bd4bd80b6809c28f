import hashlib

import pyarrow as pa

from platewatch.llm.digests import joined_sha256
from platewatch.session import settings
from tests.llm.corpus import sorted_rows, table


def test_chunks_are_hashed_in_order_across_batches(spark):
    chunks_by_key = {1: [f"piece é {i}" for i in range(50)], 2: [""], None: ["", "a"]}
    rows = [
        (key, position, text)
        for key, chunks in chunks_by_key.items()
        for position, text in enumerate(chunks)
    ]
    chunks_df = table(
        spark, reversed(rows), key=pa.int64(), place=pa.int64(), text=pa.string()
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}):
        actual = sorted_rows(
            joined_sha256(chunks_df, "key", "place", ", "), "key", "sha256"
        )
    assert actual == sorted_rows(
        (key, hashlib.sha256(", ".join(chunks).encode()).hexdigest())
        for key, chunks in chunks_by_key.items()
    )
    assert joined_sha256(chunks_df.limit(0), "key", "place", "").isEmpty()
