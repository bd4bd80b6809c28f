"""Derive dimension rows from cleaned inspections, before surrogate keys are assigned.

``within`` lists extra grouping columns, such as the batch number, for callers that derive several batches at once.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    lit,
    max_by,
    month,
    quarter,
    struct,
    weekday,
    year,
)

from platewatch.functions.labels import facility_category
from platewatch.functions.parsing import date_key
from platewatch.rules import DEFAULT_RULES, Rules
from platewatch.schemas import DIM_ESTABLISHMENT, DIM_GEOGRAPHY

# English month and day names. Formatting the date instead would convert it through the session time zone.
_MONTHS = "January February March April May June July August September October November December".split()
_WEEKDAYS = "Monday Tuesday Wednesday Thursday Friday Saturday Sunday".split()


def latest_first_order() -> Column:
    """Return the direct route's ``max_by`` ordering, which selects the latest inspection."""
    return struct("inspection_date", "inspection_id")


def lowest_id_first_order() -> Column:
    """Return the staged route's ``max_by`` ordering, which selects the inspection with the lowest id."""
    return bitwise_not("inspection_id")


def dates(inspections: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Return one row per distinct inspection date. Weeks start on Monday."""
    date_col = col("inspection_date")
    distinct_dates = inspections.select(*within, date_col).distinct()
    return distinct_dates.select(
        *within,
        date_key(date_col).alias("date_key"),
        date_col.alias("full_date"),
        year(date_col).alias("year"),
        quarter(date_col).alias("quarter"),
        month(date_col).alias("month"),
        lit(_MONTHS)[month(date_col) - 1].alias("month_name"),
        (weekday(date_col) + 1).alias("day_of_week"),
        lit(_WEEKDAYS)[weekday(date_col)].alias("day_name"),
        (weekday(date_col) >= 5).cast("int").alias("is_weekend"),
    )


def facility_types(
    inspections: DataFrame, rules: Rules = DEFAULT_RULES, within: Sequence[str] = ()
) -> DataFrame:
    """Return one row per facility label, with its standardized category."""
    names = inspections.select(
        *within, col("facility_name").alias("raw_name")
    ).distinct()
    return names.withColumn(
        "standardized_category", facility_category(col("raw_name"), rules)
    )


def geographies(
    inspections: DataFrame,
    precedence: Column,
    rules: Rules = DEFAULT_RULES,
    within: Sequence[str] = (),
) -> DataFrame:
    """Return one row per address and zip code, using the highest-``precedence`` row's coordinates even if null."""
    locations = inspections.groupBy(*within, *DIM_GEOGRAPHY.natural_key).agg(
        max_by("latitude", precedence).alias("latitude"),
        max_by("longitude", precedence).alias("longitude"),
    )
    return locations.withColumns({"city": lit(rules.city), "state": lit(rules.state)})


def establishments(inspections: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Return one row per license and name, with its latest alias and risk level and its inspection date range."""
    aggregated = inspections.groupBy(*within, *DIM_ESTABLISHMENT.natural_key).agg(
        max_by(struct("aka_name", "risk_level"), latest_first_order()).alias("newest"),
        F.min("inspection_date").alias("first_inspection_date"),
        F.max("inspection_date").alias("last_inspection_date"),
    )
    return aggregated.select("*", "newest.*").drop("newest")


def first_seen_establishments(inspections: DataFrame) -> DataFrame:
    """Return one row per license and name, taking all attributes from its inspection with the lowest id."""
    date_col = col("inspection_date")
    attributes = struct(
        "aka_name",
        "risk_level",
        date_col.alias("first_inspection_date"),
        date_col.alias("last_inspection_date"),
    )
    grouped = inspections.groupBy(*DIM_ESTABLISHMENT.natural_key)
    return (
        grouped.agg(max_by(attributes, lowest_id_first_order()).alias("first"))
        .select("*", "first.*")
        .drop("first")
    )
