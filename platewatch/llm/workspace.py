"""Scratch storage for the intermediate tables of multi-step jobs."""

from pyspark.sql import DataFrame

from platewatch.files import Scratch, is_single_process
from platewatch.llm.memory import release_memory
from platewatch.session import settings

_LOW_FOOTPRINT_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": True,
    # Arrow batches of text are copied off-heap several times on their way to Python.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


class Workspace(Scratch):
    """Scratch storage that releases shuffle files and broadcasts after each intermediate table is written.

    Peak disk and memory usage is then that of a job's largest step rather than the sum of all its steps.
    """

    def keep(self, df: DataFrame, *partition_by: str) -> DataFrame:
        spark = df.sparkSession
        with settings(spark, _LOW_FOOTPRINT_CONF):
            materialized_df = super().keep(df, *partition_by)
        # Spark frees a finished step's broadcasts and map statuses only after a GC, which it triggers just every
        # 30 minutes. In local mode the same JVM also holds the task data, so forcing a GC is too expensive.
        if not is_single_process(spark):
            release_memory(spark)
        return materialized_df
