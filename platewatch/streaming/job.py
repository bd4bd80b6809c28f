"""Base class for Structured Streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from platewatch.schemas import Table
from platewatch.session import settings
from platewatch.sources.warehouse import Warehouse

# State is never evicted by a watermark, so store it on executor disks with RocksDB and use changelog checkpointing.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """A streaming job that writes its micro-batches to ``output`` with ``foreachBatch``.

    ``name`` sets the checkpoint directory, so changing it restarts from scratch. ``follows`` is the source table.
    """

    name: str
    follows: Table
    output_mode = "append"

    def __init__(self, output: Warehouse) -> None:
        self._output = output

    def follow(
        self,
        source: Warehouse,
        interval: str | None = None,
        max_files: int | None = None,
    ) -> StreamingQuery:
        """Start the query on the source table's files, oldest first and up to ``max_files`` per micro-batch."""
        return self.start(source.stream(self.follows, max_files), interval)

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with a trigger ``interval`` such as ``'1 minute'``, or process available data and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self.write_batch)
        )
        checkpoint_path = f"{self._output.location}/checkpoints/{self.name}"
        with settings(stream_df.sparkSession, _STATE_STORE_CONF):
            return writer.trigger(**trigger).start(checkpointLocation=checkpoint_path)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Transform the stream before ``write_batch``. This is the last point at which Spark can prune columns."""
        return stream_df

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_id: int, /) -> None:
        """Apply a micro-batch to the output tables. Must be idempotent, since a batch may be replayed."""
