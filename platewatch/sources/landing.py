"""Raw JSON copy of the latest download, retained so that a load can be replayed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from platewatch import files
from platewatch.functions.text import fingerprint
from platewatch.schemas import FEED_FIELDS


class LandingZone:
    """Stores the raw feed as UTF-8 JSON Lines in the ``raw_feed.json`` directory under ``location``."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._spark = spark
        self.path = f"{str(location).rstrip('/')}/raw_feed.json"

    def land(self, records_df: DataFrame, record_count: int | None = None) -> bool:
        """Overwrite the raw copy and return True. An empty or failed batch leaves the last good copy intact.

        Pass ``record_count``, if known, to avoid running a Spark action for the emptiness check.
        """
        if records_df.isEmpty() if record_count is None else record_count == 0:
            return False
        with files.replacing(self._spark, self.path) as staging_path:
            records_df.write.json(staging_path, encoding="UTF-8")
        return True

    def replay(self, schema: StructType) -> DataFrame:
        """Read the raw copy, if any. The explicit schema keeps strings from being inferred as numbers or dates."""
        paths = [self.path] if files.exists(self._spark, self.path) else []
        return self._spark.read.schema(schema).json(paths, mode="FAILFAST")


def read_exported_arrays(spark: SparkSession, path: str) -> DataFrame:
    """Read a feed from files in its native export format: one JSON array of records per file.

    These files have no arrival sequence number, so a content hash distinguishes versions with the same ID and date.
    """
    schema = ", ".join(f"{field} string" for field in FEED_FIELDS)
    records_df = spark.read.schema(schema).json(
        str(path), multiLine=True, mode="FAILFAST"
    )
    return records_df.withColumn("record_no", fingerprint(*FEED_FIELDS))
