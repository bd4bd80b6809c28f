"""Per-establishment visit history, ordered by date and id, and the risk features derived from it."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    count_if,
    datediff,
    desc,
    least,
    lit,
    struct,
    unix_date,
    when,
)

from platewatch.functions.ratios import percentage, ratio, total
from platewatch.operators.relational import top_n
from platewatch.operators.sequences import Lag, with_window_columns
from platewatch.operators.star import Star
from platewatch.schemas import (
    COUNT_COLUMNS,
    DIM_ESTABLISHMENT,
    DIM_FACILITY_TYPE,
    DIM_GEOGRAPHY,
    FACT_INSPECTIONS,
)

VISIT_ORDER = ("inspection_date", "inspection_id")
ROLLING_VISITS = 3
CHRONIC_FAILURES = 2

VISIT_COLUMNS = (
    "inspection_id",
    "establishment_key",
    "license_number",
    "dba_name",
    "aka_name",
    "risk_level",
    "facility_category",
    "zip_code",
    "street_address",
    "latitude",
    "longitude",
    "inspection_date",
    "inspection_year",
    "inspection_type",
    "results",
    "is_failure",
    *COUNT_COLUMNS,
)
HISTORY_COLUMNS = (
    "prev_inspection_date",
    "prev_was_failure",
    "prev_result",
    "days_since_prior_inspection",
    "is_consecutive_failure",
    "cumulative_prior_failures",
    "rolling_3_prior_failure_rate",
    "inspection_visit_number",
    "is_chronic_offender",
)


def failed() -> Column:
    """Return a predicate that matches facts flagged as failures."""
    return col("is_failure") == 1


def join_dates(facts: DataFrame, star: Star, how: str = "inner") -> DataFrame:
    """Add ``inspection_date`` and ``inspection_year`` from the date dimension."""
    date_dim = star.dates.select(
        "date_key",
        col("full_date").alias("inspection_date"),
        col("year").alias("inspection_year"),
    )
    return facts.join(date_dim, "date_key", how)


def filter_known_establishments(df: DataFrame, star: Star) -> DataFrame:
    """Keep the rows whose establishment is in the dimension.

    The filter keeps or drops an establishment's entire history, so it can be deferred until after aggregation.
    """
    return df.join(star.establishments, "establishment_key", "left_semi")


def get_visits(star: Star) -> DataFrame:
    """Return the facts that have a non-null establishment key and a match in the date dimension."""
    return join_dates(star.facts.where(col("establishment_key").isNotNull()), star)


def with_history(
    dated_facts: DataFrame, establishments: DataFrame | None = None, how: str = "inner"
) -> DataFrame:
    """Add the nine history columns, each computed only from the current and preceding visits.

    A visit is flagged chronic if it is a consecutive failure or has at least two prior failures.
    ``establishments``, if given, is joined using join type ``how``.
    """
    lag_columns = [f"_failed_{offset}" for offset in range(1, ROLLING_VISITS + 1)]
    windowed = with_window_columns(
        dated_facts,
        "establishment_key",
        VISIT_ORDER,
        lags={
            "prev_inspection_date": Lag("inspection_date"),
            "prev_result": Lag("results"),
            **{
                name: Lag("is_failure", offset)
                for offset, name in enumerate(lag_columns, start=1)
            },
        },
        totals={"cumulative_prior_failures": failed().cast("int")},
        groups=establishments,
        how=how,
    ).withColumnRenamed("place", "inspection_visit_number")
    prior_failure_flags = [col(name).eqNullSafe(1) for name in lag_columns]
    rolling_counts = {
        "_failures": reduce(
            operator.add, (flag.cast("int") for flag in prior_failure_flags)
        ),
        "_visits": least(col("inspection_visit_number") - 1, lit(ROLLING_VISITS)),
    }
    is_consecutive_failure = failed() & prior_failure_flags[0]
    features = {
        "prev_was_failure": col(lag_columns[0]),
        "days_since_prior_inspection": coalesce(
            datediff("inspection_date", "prev_inspection_date"), lit(0)
        ),
        "is_consecutive_failure": is_consecutive_failure.cast("int"),
        "rolling_3_prior_failure_rate": ratio("_failures", "_visits"),
        "is_chronic_offender": (
            is_consecutive_failure
            | (col("cumulative_prior_failures") >= CHRONIC_FAILURES)
        ).cast("int"),
    }
    return (
        windowed.withColumns(rolling_counts)
        .withColumns(features)
        .drop(*rolling_counts, *lag_columns)
    )


def build_establishment_histories(star: Star) -> DataFrame:
    """Build the risk mart without facility and location. Names are joined after the sort to keep its rows narrow."""
    return with_history(get_visits(star), star.establishments)


def build_inspection_history(star: Star) -> DataFrame:
    """Enrich facts that have a known establishment and date with establishment, facility and location attributes."""
    return _join_facility_and_geography(
        star.describe(get_visits(star), DIM_ESTABLISHMENT), star
    ).select(*VISIT_COLUMNS)


def build_risk_mart(star: Star) -> DataFrame:
    """Build the risk mart: the output of ``build_inspection_history`` plus the history columns."""
    return _join_facility_and_geography(
        build_establishment_histories(star), star
    ).select(*VISIT_COLUMNS, *HISTORY_COLUMNS)


def build_compact_risk_mart(star: Star) -> DataFrame:
    """Compute the main history columns from facts and dates only. Null establishment keys share one history."""
    return with_history(join_dates(star.facts, star)).select(
        "inspection_id",
        "establishment_key",
        "inspection_date",
        "is_failure",
        "days_since_prior_inspection",
        "is_consecutive_failure",
        "cumulative_prior_failures",
        "rolling_3_prior_failure_rate",
    )


def summarize_mart(mart: DataFrame) -> DataFrame:
    """Count the inspections in the mart and those flagged chronic."""
    return mart.agg(
        F.count("*").alias("mart_rows"),
        total("is_chronic_offender").alias("chronic_rows"),
    )


def top_chronic_incidents(mart: DataFrame, count: int = 5) -> DataFrame:
    """Return the chronic inspections with the most prior failures. Results are not deduplicated by establishment."""
    chronic = mart.where(col("is_chronic_offender") == 1).select(
        "inspection_id",
        "license_number",
        "dba_name",
        "risk_level",
        "cumulative_prior_failures",
        "rolling_3_prior_failure_rate",
    )
    order_by = [
        desc("cumulative_prior_failures"),
        desc("rolling_3_prior_failure_rate"),
        "inspection_id",
    ]
    return top_n(chronic, order_by, count)


def diff_marts(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return ``after`` with a ``change_kind`` column: 'new', 'changed' (a history column differs) or 'same'."""
    history = struct(*HISTORY_COLUMNS)
    previous = before.select("inspection_id", history.alias("_earlier"))
    change_kind = (
        when(col("_earlier").isNull(), "new")
        .when(col("_earlier") == history, "same")
        .otherwise("changed")
    )
    return (
        after.join(previous, "inspection_id", "left")
        .withColumn("change_kind", change_kind)
        .drop("_earlier")
    )


def backfill_facts(star: Star) -> DataFrame:
    """Backfill both placeholder columns of the inspection facts. Facts outside the mart keep their existing values."""
    dated_facts = join_dates(star.facts, star, "left")
    has_key_and_date = (
        col("establishment_key").isNotNull() & col("inspection_date").isNotNull()
    )
    known_establishments = star.establishments.select(
        "establishment_key", lit(True).alias("_known")
    )
    source_columns = {
        "days_since_last_inspection": "days_since_prior_inspection",
        "prior_failures_cumulative": "cumulative_prior_failures",
    }
    backfill_exprs = {
        column: when(col("_known"), col(source).cast("int")).otherwise(col(column))
        for column, source in source_columns.items()
    }
    updated = with_history(
        dated_facts.where(has_key_and_date), known_establishments, how="left"
    ).withColumns(backfill_exprs)
    return updated.select(FACT_INSPECTIONS.columns).unionByName(
        dated_facts.where(~has_key_and_date).select(FACT_INSPECTIONS.columns)
    )


def failure_follow_up(star: Star) -> DataFrame:
    """Compute average days from a failure to the next visit, and repeat failure rate, by year and facility category."""
    latest_first = [-unix_date("inspection_date"), bitwise_not("inspection_id")]
    lead_columns = {
        "next_date": Lag("inspection_date"),
        "next_failure": Lag("is_failure"),
    }
    known_establishments = star.establishments.select("establishment_key")
    failures = with_window_columns(
        get_visits(star),
        "establishment_key",
        latest_first,
        lead_columns,
        groups=known_establishments,
    ).where(failed())
    return (
        _join_facility_category(failures, star)
        .groupBy("inspection_year", "facility_category")
        .agg(
            F.count("*").alias("failures"),
            F.count("next_date").alias("followed_up"),
            count_if(col("next_failure") == 1).alias("failed_again"),
            F.sum(datediff("next_date", "inspection_date")).alias("days"),
        )
        .withColumn("repeat_failure_pct", percentage("failed_again", "followed_up"))
        .withColumn("avg_days_to_follow_up", ratio("days", "followed_up"))
        .drop("days")
    )


def _join_facility_category(facts: DataFrame, star: Star) -> DataFrame:
    enriched = star.describe(facts, DIM_FACILITY_TYPE, how="left")
    return enriched.withColumnRenamed("standardized_category", "facility_category")


def _join_facility_and_geography(facts: DataFrame, star: Star) -> DataFrame:
    return star.describe(
        _join_facility_category(facts, star), DIM_GEOGRAPHY, how="left"
    )
