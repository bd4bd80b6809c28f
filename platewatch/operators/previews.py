"""Preview queries for spot-checking that data was loaded and that the tables join correctly."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, desc_nulls_last

from platewatch.operators.relational import top_n
from platewatch.operators.star import Star
from platewatch.schemas import DIMENSIONS


def count_citations_per_inspection(
    violations: DataFrame, output_column: str
) -> DataFrame:
    """Count the citation rows per ``inspection_id``, storing the result in ``output_column``."""
    return violations.groupBy("inspection_id").agg(count("*").alias(output_column))


def latest_staged_inspections(inspections: DataFrame, limit: int = 10) -> DataFrame:
    """Return the most recent staged inspections."""
    columns = (
        "inspection_id",
        "dba_name",
        "facility_type",
        "risk_level",
        "address",
        "inspection_date",
        "results",
    )
    return top_n(
        inspections.select(*columns),
        [desc_nulls_last("inspection_date"), "inspection_id"],
        limit,
    )


def first_staged_violations(violations: DataFrame, limit: int = 10) -> DataFrame:
    """Return the staged citations with the lowest IDs."""
    return violations.orderBy("violation_id").limit(limit)


def most_cited_facilities(
    inspections: DataFrame, violations: DataFrame, limit: int = 10
) -> DataFrame:
    """Return the staged names and facility types with the most citations. Branches of a chain are grouped together."""
    citation_totals = (
        count_citations_per_inspection(violations, "citations")
        .join(inspections, "inspection_id")
        .groupBy("dba_name", "facility_type")
        .agg(F.sum("citations").alias("total_violations_cited"))
    )
    return top_n(
        citation_totals,
        [desc("total_violations_cited"), "dba_name", "facility_type"],
        limit,
    )


def star_preview(star: Star, limit: int = 5) -> DataFrame:
    """Return the most recent fact rows that have a match in all four dimensions."""
    denormalized = star.describe(star.facts, *DIMENSIONS).select(
        "inspection_id",
        col("full_date").alias("inspection_date"),
        col("dba_name").alias("establishment_name"),
        col("standardized_category").alias("facility_type"),
        "street_address",
        "zip_code",
        "inspection_type",
        "results",
        "priority_violations_count",
        "total_violations_count",
    )
    return top_n(denormalized, [desc("inspection_date"), "inspection_id"], limit)
