"""Clean raw feed records into typed inspections for the direct route."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from platewatch.functions import labels, parsing
from platewatch.functions.grammars import TAGGED, Grammar
from platewatch.functions.text import cut, normalize, default_if_empty
from platewatch.operators.citations import with_tier_counts
from platewatch.operators.screening import best_versions, parse_id_and_date
from platewatch.rules import (
    DEFAULT_RULES,
    MISSING_LICENSE,
    UNKNOWN_ADDRESS,
    UNKNOWN_NAME,
    Rules,
)
from platewatch.schemas import (
    COUNT_COLUMNS,
    DIM_ESTABLISHMENT,
    DIM_FACILITY_TYPE,
    DIM_GEOGRAPHY,
)

# Source columns for the dimension tables.
DIMENSION_COLUMNS = (
    "inspection_id",
    "inspection_date",
    "license_number",
    "dba_name",
    "aka_name",
    "risk_level",
    "facility_name",
    "street_address",
    "zip_code",
    "latitude",
    "longitude",
)
# Cleaned inspection columns common to both routes.
CLEAN_COLUMNS = (*DIMENSION_COLUMNS, "inspection_type", "results", "is_failure")


def license_number(text: Column | str) -> Column:
    """Parse the license number, defaulting to 0 if it is missing or malformed."""
    return coalesce(parsing.whole_number(text), lit(MISSING_LICENSE))


def normalized_name_columns() -> dict[str, Column]:
    """Return expressions for the normalized name, alias and facility label.

    Natural keys are truncated to their column widths once, so that a fact always joins to its derived dimension row.
    """
    dba_name = cut(
        default_if_empty(normalize("dba_name"), UNKNOWN_NAME),
        DIM_ESTABLISHMENT.widths["dba_name"],
    )
    facility_name = default_if_empty(normalize("facility_type"), UNKNOWN_NAME)
    return {
        "dba_name": dba_name,
        "aka_name": cut(
            default_if_empty(normalize("aka_name"), dba_name),
            DIM_ESTABLISHMENT.widths["aka_name"],
        ),
        "facility_name": cut(facility_name, DIM_FACILITY_TYPE.widths["raw_name"]),
    }


def street_address(text: Column | str) -> Column:
    """Normalize the address and truncate it to its column width."""
    return cut(
        default_if_empty(normalize(text), UNKNOWN_ADDRESS),
        DIM_GEOGRAPHY.widths["street_address"],
    )


def clean_business(records: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Clean the license, names, facility label and risk level of every record, valid or not."""
    return records.withColumns(
        {
            **normalized_name_columns(),
            "license_number": license_number("license_"),
            "risk_level": labels.risk_level("risk", rules),
        }
    )


def clean_location(records: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Clean the address, zip code and coordinates of every record, valid or not."""
    cleaned = records.withColumns(
        {
            "street_address": street_address("address"),
            "zip_code": parsing.zip_code("zip"),
            "latitude": parsing.clean_decimal_text("latitude"),
            "longitude": parsing.clean_decimal_text("longitude"),
        }
    )
    return cleaned.withColumns(
        parsing.validate_coordinates(col("latitude"), col("longitude"), rules.box)
    )


def clean_outcome(records: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Standardize the inspection type and result of every record, valid or not, and flag failures."""
    cleaned = records.withColumns(
        {
            "inspection_type": labels.inspection_category("inspection_type", rules),
            "results": labels.inspection_result("results", rules),
        }
    )
    return cleaned.withColumn("is_failure", labels.failure_flag(col("results")))


def clean_fields(records: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Clean the business, location and outcome fields of every record."""
    return clean_outcome(clean_location(clean_business(records, rules), rules), rules)


def clean_inspections(
    feed: DataFrame,
    rules: Rules = DEFAULT_RULES,
    grammar: Grammar = TAGGED,
    within: Sequence[str] = (),
) -> DataFrame:
    """Return one cleaned row per inspection and ``within`` group, with its citation ``entries`` and their counts.

    Entries are counted before deduplication, so the long violations text is shuffled only for callers that select
    ``entries``. The other fields are cleaned after deduplication, for the retained version only.
    """
    records = parse_id_and_date(feed).withColumn(
        "entries", grammar.entries(col("violations"))
    )
    inspections = clean_fields(
        best_versions(with_tier_counts(records, col("entries"), rules), within), rules
    )
    date_key = parsing.date_key("inspection_date").alias("date_key")
    return inspections.select(
        *within, *CLEAN_COLUMNS, date_key, *COUNT_COLUMNS, "entries"
    )
