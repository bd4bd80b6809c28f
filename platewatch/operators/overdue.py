"""Reports on open establishments that have exceeded the mandated inspection interval for their risk level."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, struct

from platewatch.files import Scratch
from platewatch.functions.labels import first_match, is_one_of
from platewatch.functions.parsing import days_since
from platewatch.operators.history import VISIT_ORDER, get_visits
from platewatch.operators.profiles import build_risk_profiles
from platewatch.operators.relational import top_n
from platewatch.operators.salting import salted_join
from platewatch.operators.sequences import with_window_columns
from platewatch.operators.star import Star
from platewatch.operators.zips import score_hotspots, zip_totals
from platewatch.rules import CLOSED_RESULTS, DEFAULT_RULES, UP_TO_DATE, Rules

_BUSINESS_COLUMNS = ("license_number", "dba_name", "aka_name", "risk_level")
_LOCATION_COLUMNS = ("street_address", "zip_code", "latitude", "longitude")
_WORKLIST_COLUMNS = (
    "license_number",
    "dba_name",
    "zip_code",
    "overdue_status",
    "days_overdue",
    "is_chronic_offender",
)


def get_latest_visits(star: Star, located: bool = True) -> DataFrame:
    """Return the latest inspection date and result for each inspected establishment.

    Both come from the fact table because the dimension goes stale. If ``located`` is true, each location column is
    the maximum over all the establishment's visits, so the four values may come from different addresses.
    """
    visits = get_visits(star).withColumn("last", struct(*VISIT_ORDER, "results"))
    location_columns = _LOCATION_COLUMNS if located else ()
    if located:
        # Pre-aggregate to one row per establishment and address before the join, regardless of visit count.
        per_address = visits.groupBy("establishment_key", "geography_key").agg(
            F.max("last").alias("last")
        )
        visits = salted_join(
            per_address,
            star.geographies,
            ["geography_key"],
            "left",
            "establishment_key",
            star.facts,
        )
    latest = visits.groupBy("establishment_key").agg(
        *(F.max(column).alias(column) for column in ("last", *location_columns))
    )
    return latest.join(star.establishments, "establishment_key").select(
        "establishment_key",
        *_BUSINESS_COLUMNS,
        *location_columns,
        col("last.inspection_date").alias("most_recent_inspection_date"),
        col("last.results").alias("most_recent_result"),
    )


def with_overdue_status(
    latest_visits: DataFrame, as_of: date | None = None, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Filter out establishments last reported closed, and add the overdue status on the ``as_of`` date.

    ``as_of`` defaults to the day on which the query runs. A risk level without a mandate is never overdue.
    """
    days_elapsed = days_since(as_of, "most_recent_inspection_date")
    mandate_cases = [
        (is_one_of("risk_level", mandate.risk_level), mandate)
        for mandate in rules.mandates
    ]
    interval_cases = [(matches, mandate.days) for matches, mandate in mandate_cases]
    overdue_cases = [
        (matches & (days_elapsed > mandate.days), mandate.overdue_status)
        for matches, mandate in mandate_cases
    ]
    return latest_visits.where(
        ~is_one_of("most_recent_result", *CLOSED_RESULTS)
    ).withColumns(
        {
            "days_since_last_inspection": days_elapsed,
            "inspection_mandate_days": first_match(
                interval_cases, rules.default_mandate_days
            ),
            "overdue_status": first_match(overdue_cases, UP_TO_DATE),
        }
    )


def overdue_inspections(
    star: Star, as_of: date | None = None, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return every open establishment with its location, latest visit and overdue status."""
    return with_overdue_status(get_latest_visits(star), as_of, rules).drop(
        "establishment_key"
    )


def overdue_breakdown(
    star: Star, as_of: date | None = None, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count open establishments per overdue status, in descending order of count."""
    statuses = with_overdue_status(get_latest_visits(star, located=False), as_of, rules)
    counts = statuses.groupBy("overdue_status").agg(
        count("*").alias("total_establishments")
    )
    return counts.orderBy(desc("total_establishments"), "overdue_status")


def longest_uninspected(
    star: Star, as_of: date | None = None, rules: Rules = DEFAULT_RULES, limit: int = 10
) -> DataFrame:
    """Return the open establishments with the most days since their last inspection, whether or not overdue."""
    establishments = with_overdue_status(
        get_latest_visits(star, located=False), as_of, rules
    ).select(
        "license_number",
        "dba_name",
        "risk_level",
        "days_since_last_inspection",
        "inspection_mandate_days",
        "overdue_status",
    )
    return top_n(
        establishments,
        [desc("days_since_last_inspection"), "license_number", "dba_name"],
        limit,
    )


def inspection_worklist(
    star: Star, as_of: date | None = None, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Rank overdue establishments per zip code by mandate urgency, chronic offender status, then days overdue."""
    overdue = with_overdue_status(get_latest_visits(star), as_of, rules).where(
        col("overdue_status") != UP_TO_DATE
    )
    chronic_flags = build_risk_profiles(get_visits(star)).select(
        "establishment_key", "is_chronic_offender"
    )
    overdue = overdue.withColumn(
        "days_overdue",
        col("days_since_last_inspection") - col("inspection_mandate_days"),
    )
    worklist = overdue.join(chronic_flags, "establishment_key").select(
        "establishment_key", *_WORKLIST_COLUMNS
    )
    # Materialize the worklist: ranking scans it more than once, and it is much smaller than the fact table.
    worklist = Scratch(worklist.sparkSession, "worklist").keep(worklist)

    statuses = [mandate.overdue_status for mandate in rules.mandates]
    urgency = first_match(
        (
            (col("overdue_status") == status, rank)
            for rank, status in enumerate(statuses)
        ),
        0,
    )
    order = [
        urgency,
        -col("is_chronic_offender"),
        -col("days_overdue"),
        "license_number",
        "dba_name",
        "establishment_key",
    ]
    scores = score_hotspots(zip_totals(star.facts, star), rules).select(
        "zip_code", "composite_hotspot_score"
    )
    ranked = with_window_columns(worklist, "zip_code", order, groups=scores, how="left")
    return ranked.select(
        *_WORKLIST_COLUMNS, "composite_hotspot_score", col("place").alias("rank_in_zip")
    )
