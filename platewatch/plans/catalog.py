"""Query discovery for the CLI and other callers that run queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from platewatch.plans import (
    feed,
    ingest,
    insights,
    loads,
    quality,
    reports,
    risk,
    serving,
    staging,
    storage,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: member
        for module in (
            ingest,
            feed,
            staging,
            loads,
            storage,
            risk,
            reports,
            serving,
            quality,
            insights,
            streams,
        )
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
