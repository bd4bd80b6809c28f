"""Table access, surrogate key lookups and denormalization for the star schema."""

from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from platewatch.operators.relational import lookup
from platewatch.operators.salting import salted_join
from platewatch.schemas import (
    COUNT_COLUMNS,
    DIM_DATE,
    DIM_ESTABLISHMENT,
    DIM_FACILITY_TYPE,
    DIM_GEOGRAPHY,
    DIMENSIONS,
    FACT_INSPECTIONS,
    FACT_VIOLATIONS,
    KEYED_DIMENSIONS,
    Table,
)

FLAT_COLUMNS = (
    "inspection_id",
    "full_date",
    "license_number",
    "dba_name",
    "aka_name",
    "risk_level",
    "first_inspection_date",
    "last_inspection_date",
    "street_address",
    "zip_code",
    "latitude",
    "longitude",
    "raw_name",
    "standardized_category",
    "inspection_type",
    "results",
    "is_failure",
    *COUNT_COLUMNS,
    "stored_violations",
    "severity_points",
)


class Star:
    """The six star schema tables, loaded lazily so that reports skip file listing for tables they do not read."""

    def __init__(self, read_table: Callable[[Table], DataFrame]) -> None:
        self.table = cache(read_table)

    @property
    def dates(self) -> DataFrame:
        return self.table(DIM_DATE)

    @property
    def facility_types(self) -> DataFrame:
        return self.table(DIM_FACILITY_TYPE)

    @property
    def geographies(self) -> DataFrame:
        return self.table(DIM_GEOGRAPHY)

    @property
    def establishments(self) -> DataFrame:
        return self.table(DIM_ESTABLISHMENT)

    @property
    def facts(self) -> DataFrame:
        return self.table(FACT_INSPECTIONS)

    @property
    def violations(self) -> DataFrame:
        return self.table(FACT_VIOLATIONS)

    def describe(
        self, facts: DataFrame, *dimensions: Table, how: str = "inner"
    ) -> DataFrame:
        """Join ``dimensions`` to ``facts``, whose rows must derive one-to-one from this schema's fact table."""
        for dimension in dimensions:
            facts = salted_join(
                facts,
                self.table(dimension),
                [dimension.key],
                how,
                "inspection_id",
                like=self.facts,
            )
        return facts


def resolve_keys(
    inspections: DataFrame, star: Star, like: DataFrame | None = None
) -> DataFrame:
    """Add surrogate keys and the other fact columns to cleaned inspections. Unmatched natural keys resolve to null.

    ``like`` is an optional cheaper DataFrame to sample for hot keys instead of ``inspections``.
    """
    facts = inspections.withColumnRenamed("facility_name", "raw_name")
    like = (
        facts if like is None else like.withColumnRenamed("facility_name", "raw_name")
    )
    for dimension in KEYED_DIMENSIONS:
        # Storage cannot enforce unique natural keys, so deduplicate them to prevent join fan-out.
        key_lookup = (
            star.table(dimension)
            .groupBy(*dimension.natural_key)
            .agg(F.min(dimension.key).alias(dimension.key))
        )
        facts = salted_join(
            facts,
            key_lookup,
            dimension.natural_key,
            "left",
            "inspection_id",
            like,
            join=lookup,
        )
    placeholder_cols = {
        "days_since_last_inspection": lit(None).cast("int"),
        "prior_failures_cumulative": lit(0),
    }
    return facts.withColumns(placeholder_cols)


def find_uncited_inspections(star: Star) -> DataFrame:
    """Return the IDs of inspections that have no stored citations."""
    cited_ids = star.violations.select("inspection_id").distinct()
    return star.facts.select("inspection_id").join(
        cited_ids, "inspection_id", "left_anti"
    )


def with_citation_totals(facts: DataFrame, star: Star) -> DataFrame:
    """Add the stored citation count and total severity weight to each fact row."""
    citation_totals = star.violations.groupBy("inspection_id").agg(
        count("*").alias("stored_violations"),
        F.sum("severity_weight").alias("severity_points"),
    )
    return facts.join(citation_totals, "inspection_id", "left").fillna(
        0, ["stored_violations", "severity_points"]
    )


def flatten(star: Star, facts: DataFrame | None = None) -> DataFrame:
    """Denormalize to one row per fact with its dimension attributes, stored citation count and total severity weight.

    ``facts`` overrides the star schema's fact table; any extra columns it has are appended to the result.
    """
    facts = star.facts if facts is None else facts
    facts_with_totals = with_citation_totals(facts, star)
    extra_cols = [
        column for column in facts.columns if column not in FACT_INSPECTIONS.columns
    ]
    return star.describe(facts_with_totals, *DIMENSIONS, how="left").select(
        *FLAT_COLUMNS, *extra_cols
    )
