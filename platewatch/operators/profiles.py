"""Establishment risk profiles: fixed-size aggregates that can be merged in any order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    col,
    collect_list,
    count,
    count_if,
    desc,
    flatten,
    get,
    size,
    sort_array,
    struct,
)

from platewatch.functions.ratios import exact_ratio
from platewatch.operators.history import (
    CHRONIC_FAILURES,
    ROLLING_VISITS,
    VISIT_ORDER,
    failed,
)
from platewatch.operators.relational import top_n_per_key, union_all


def build_risk_profiles(
    visits: DataFrame, existing_profiles: DataFrame | None = None
) -> DataFrame:
    """Build one profile per establishment with its totals, last three visits and derived risk metrics.

    If given, ``existing_profiles`` is merged in. It holds profiles built from other visits, whether older or newer.
    The merge aggregates at most five small rows per establishment, regardless of history length.
    """
    key = "establishment_key"
    counts = visits.groupBy(key).agg(
        count("*").alias("total_inspections"),
        count_if(failed()).alias("total_failures"),
    )
    latest_visits = top_n_per_key(
        visits, [key], [desc(column) for column in VISIT_ORDER], ROLLING_VISITS
    )
    visit_struct = struct(*VISIT_ORDER, failed().alias("failed"), "results")
    partial_profiles = [
        counts,
        latest_visits.select(key, array(visit_struct).alias("recent_visits")),
    ]
    if existing_profiles is not None:
        partial_profiles.append(
            existing_profiles.select(
                key, "total_inspections", "total_failures", "recent_visits"
            )
        )

    visits_desc = sort_array(flatten(collect_list("recent_visits")), asc=False)
    merged = (
        union_all(partial_profiles)
        .groupBy(key)
        .agg(
            F.sum("total_inspections").alias("total_inspections"),
            F.sum("total_failures").alias("total_failures"),
            F.slice(visits_desc, 1, ROLLING_VISITS).alias("recent_visits"),
        )
    )

    last_visit = get("recent_visits", 0)
    previous_visit = get("recent_visits", 1)
    recent_failures = size(array_remove("recent_visits.failed", False)).cast("bigint")
    prior_failures = col("total_failures") - last_visit["failed"].cast("int")
    is_chronic = (last_visit["failed"] & previous_visit["failed"].eqNullSafe(True)) | (
        prior_failures >= CHRONIC_FAILURES
    )
    return merged.withColumns(
        {
            "most_recent_inspection_date": last_visit["inspection_date"],
            "most_recent_result": last_visit["results"],
            "recent_failure_rate": exact_ratio(
                recent_failures, size("recent_visits")
            ).cast("double"),
            "is_chronic_offender": is_chronic.cast("int"),
        }
    )
