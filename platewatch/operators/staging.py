"""Staged load: lightly clean feed records into two staging tables, then conform them to the star schema.

The defaults intentionally differ from the direct load. A missing result defaults to a pass, a missing facility type
defaults to restaurant, short ZIP codes are retained, and every entry in the violations text counts as a citation.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    nullif,
    upper,
    when,
)

from platewatch.files import Scratch
from platewatch.functions import labels, parsing
from platewatch.functions.text import cut, default_if_empty, strip, title_case
from platewatch.operators.cleaning import (
    CLEAN_COLUMNS,
    license_number,
    normalized_name_columns,
    street_address,
)
from platewatch.operators.salting import split_matched_unmatched
from platewatch.rules import (
    CORE_TIER,
    DEFAULT_RULES,
    MISSING_DATE,
    MISSING_CODE,
    MISSING_LICENSE,
    PASS,
    PRIORITY_TIER,
    UNASSIGNED_RISK,
    UNKNOWN_RESULT,
    Rules,
)
from platewatch.schemas import COUNT_COLUMNS, FACT_VIOLATIONS, RAW_INSPECTIONS


def stage_fields(records: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add the ``raw_inspections`` columns to validated records. Defaults are applied before trimming."""
    widths = RAW_INSPECTIONS.widths
    dba_name = upper(strip(default_if_empty("dba_name", "")))
    string_cols = {
        "dba_name": dba_name,
        "aka_name": upper(
            strip(default_if_empty("aka_name", cut(dba_name, widths["dba_name"])))
        ),
        "facility_type": title_case(
            strip(default_if_empty("facility_type", "Restaurant"))
        ),
        "risk_level": strip(default_if_empty("risk", UNASSIGNED_RISK)),
        "address": upper(strip(default_if_empty("address", ""))),
        "city": upper(strip(default_if_empty("city", rules.city))),
        "state": upper(strip(default_if_empty("state", rules.state))),
        "zip_code": default_if_empty("zip", ""),
        "inspection_type": strip(default_if_empty("inspection_type", "Routine")),
        "results": strip(default_if_empty("results", PASS)),
    }
    truncated_cols = {
        name: cut(expr, widths[name]) for name, expr in string_cols.items()
    }
    return stage_coordinates(records).withColumns(
        {**truncated_cols, "license_number": license_number("license_")}
    )


def stage_coordinates(records: DataFrame) -> DataFrame:
    """Round coordinates to six decimal places. Either may be missing, but an unparseable value sets both to null."""
    temp_cols = {"latitude": "_north", "longitude": "_east"}
    parsed = records.withColumns(
        {
            temp_col: parsing.clean_decimal_text(raw_col)
            for raw_col, temp_col in temp_cols.items()
        }
    )
    parsed = parsed.withColumns(
        {
            temp_col: parsing.parse_coordinate(col(temp_col))
            for temp_col in temp_cols.values()
        }
    )
    invalid_lat, invalid_lon = (
        col(temp_col).isNull() & (col(raw_col) != "")
        for raw_col, temp_col in temp_cols.items()
    )
    coordinates = {
        raw_col: when(invalid_lat | invalid_lon, None).otherwise(col(temp_col))
        for raw_col, temp_col in temp_cols.items()
    }
    return parsed.withColumns(coordinates).drop(*temp_cols.values())


def conform_fields(staged: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add the cleaned columns required by the star schema to staged inspections."""
    conformed = staged.withColumns(
        {
            **normalized_name_columns(),
            **parsing.validate_coordinates(
                col("latitude"), col("longitude"), rules.box
            ),
            "street_address": street_address("address"),
            "inspection_date": coalesce(
                "inspection_date", parsing.date_literal(MISSING_DATE)
            ),
            "license_number": coalesce("license_number", lit(MISSING_LICENSE)),
            "risk_level": labels.risk_level("risk_level", rules),
            "zip_code": nullif(cut("zip_code", 5), lit("")),
            "inspection_type": labels.inspection_category("inspection_type", rules),
            "results": coalesce(title_case(strip("results")), lit(UNKNOWN_RESULT)),
        }
    )
    return conformed.withColumn("is_failure", labels.failure_flag(col("results")))


def citations_of(
    violations: DataFrame, inspections: DataFrame, scratch: Scratch | None = None
) -> DataFrame:
    """Return the staged citations whose inspection ID exists in ``inspections``."""
    matched, _ = split_matched_unmatched(
        violations, inspections, "inspection_id", "violation_id", scratch
    )
    return matched


def conform_violations(
    violations: DataFrame, inspections: DataFrame, scratch: Scratch | None = None
) -> DataFrame:
    """Filter staged citations to known inspections, fill nulls and derive the severity weight from the tier label."""
    filled = citations_of(violations, inspections, scratch).fillna(
        {
            "violation_code": MISSING_CODE,
            "violation_description": "",
            "severity_tier": CORE_TIER,
            "inspector_comment": "",
        }
    )
    tier = col("severity_tier")
    return filled.withColumns(
        {
            "violation_description": cut(
                "violation_description", FACT_VIOLATIONS.widths["violation_description"]
            ),
            "severity_weight": when(tier.contains("Critical"), 3)
            .when(tier.contains("Serious"), 2)
            .otherwise(1),
        }
    ).select(FACT_VIOLATIONS.columns)


def with_staged_counts(inspections: DataFrame, violations: DataFrame) -> DataFrame:
    """Add each inspection's three per-tier citation counts and their total. Unrecognized tier labels count as core."""
    tier = col("severity_tier")
    weight = (
        when(tier.contains(PRIORITY_TIER), 3)
        .when(tier.contains("Priority Foundation"), 2)
        .otherwise(1)
    )
    measures = [
        count_if(weight == 3),
        count_if(weight == 2),
        count_if(weight == 1),
        count("*"),
    ]
    counts = violations.groupBy("inspection_id").agg(
        *(
            measure.cast("int").alias(name)
            for name, measure in zip(COUNT_COLUMNS, measures, strict=True)
        )
    )
    return inspections.join(counts, "inspection_id", "left").fillna(
        0, list(COUNT_COLUMNS)
    )


def conform_inspections(
    staged: DataFrame, violations: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Conform staged inspections to the direct load's cleaned schema, including the citation counts."""
    date_key = parsing.date_key("inspection_date").alias("date_key")
    return with_staged_counts(
        conform_fields(staged, rules).select(*CLEAN_COLUMNS, date_key), violations
    )
