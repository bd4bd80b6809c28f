"""The three additive measures used by most reports.

Reports pre-aggregate the facts by foreign key with ``aggregate_measures``, join dimensions to that much smaller
result, and re-aggregate with ``roll_up_measures``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if

from platewatch.functions.ratios import total
from platewatch.operators.history import failed

MEASURES = ("inspections", "failures", "priority_violations")


def aggregate_measures(
    facts: DataFrame, *keys: str, extras: Sequence[Column] = ()
) -> DataFrame:
    """Count the inspections, failures and priority violations of each group of facts."""
    return facts.groupBy(*keys).agg(
        count("*").alias("inspections"),
        count_if(failed()).alias("failures"),
        total("priority_violations_count").alias("priority_violations"),
        *extras,
    )


def roll_up_measures(
    aggregated: DataFrame, keys: Sequence[str], *extras: Column
) -> DataFrame:
    """Roll up pre-aggregated measures to the coarser grain defined by ``keys``."""
    return aggregated.groupBy(*keys).agg(
        *(F.sum(measure).alias(measure) for measure in MEASURES), *extras
    )
