"""Apply Python functions to full texts inside Spark tasks, in size-bounded slices of Arrow batches."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from platewatch.llm.documents import text_or_empty

MAX_SLICE_BYTES = 2**20

# Takes a slice's texts as UTF-8 bytes, followed by any extra columns requested. Returns one tuple per text.
Reader = Callable[..., Iterable[tuple]]


def scan_texts(
    df: DataFrame,
    output_ddl: str,
    reader_factory: Callable[[], Reader],
    *extra_cols: str
) -> DataFrame:
    """Replace ``text`` with the ``output_ddl`` columns that a reader computes from it. Each task creates one reader."""
    result_schema = StructType.fromDDL(output_ddl)
    result_type = to_arrow_type(result_schema)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = None
        for batch in slices(batches):
            reader = reader or reader_factory()
            results = pa.array(
                reader(*(batch[name].to_pylist() for name in ("text", *extra_cols))),
                result_type,
            )
            passthrough = batch.drop_columns("text")
            yield pa.record_batch(
                [*passthrough.columns, *results.flatten()],
                [*passthrough.column_names, *result_schema.names],
            )

    schema = StructType([*df.drop("text").schema, *result_schema])
    return cast_text_to_binary(df).mapInArrow(scan, schema)


def cast_text_to_binary(df: DataFrame) -> DataFrame:
    """Cast ``text`` to binary so that even malformed UTF-8 can be passed to Python."""
    return df.withColumn("text", text_or_empty().cast("binary"))


def slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of at most ``MAX_SLICE_BYTES`` of text, not counting each slice's last row."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy().astype(np.int64)
        starts = np.flatnonzero(
            np.diff((sizes.cumsum() - sizes) // MAX_SLICE_BYTES, prepend=-1)
        )
        for start, length in zip(
            starts, np.diff(starts, append=len(batch)), strict=True
        ):
            yield batch.slice(start, length)
