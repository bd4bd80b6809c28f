"""Reconciliation checks: direct vs. staged route, tagged vs. delimited grammar, and feed vs. warehouse."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count_if,
    greatest,
    inline,
    lit,
    lower,
    posexplode,
    size,
    struct,
    transform,
)

from platewatch.files import Scratch
from platewatch.functions.grammars import DELIMITED, TAGGED, entry_code
from platewatch.functions.labels import facility_category
from platewatch.functions.parsing import date_key
from platewatch.operators.citations import with_tier_counts
from platewatch.operators.cleaning import clean_fields, clean_outcome
from platewatch.operators.screening import (
    get_accepted_for_inspections,
    best_versions,
    parse_id_and_date,
    filter_valid_records,
)
from platewatch.operators.staging import conform_fields, stage_fields
from platewatch.rules import DEFAULT_RULES, Rules
from platewatch.schemas import FEED_FIELDS

_OUTCOME_COLUMNS = (
    "results",
    "is_failure",
    "priority_violations_count",
    "total_violations_count",
)


def diff_routes(feed: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the values that the direct and staged routes would store differently for the same inspection.

    Both routes accept the same source record, so both outputs are computed in a single pass without a join.
    """
    fields = (*_OUTCOME_COLUMNS, "raw_name", "standardized_category", "zip_code")
    facility_name = col("facility_name")
    violations_text = col("violations")
    category = facility_category(facility_name, rules).alias("standardized_category")
    route_output = struct(
        *_OUTCOME_COLUMNS, facility_name.alias("raw_name"), category, "zip_code"
    )

    records = filter_valid_records(feed).withColumn(
        "record", struct("record_no", *FEED_FIELDS)
    )
    direct = with_tier_counts(
        clean_fields(records, rules), TAGGED.entries(violations_text), rules
    )
    records = direct.select("record.*", route_output.alias("direct"))
    staged = with_tier_counts(
        conform_fields(stage_fields(records, rules), rules),
        DELIMITED.entries(violations_text),
        rules,
    )
    return _diff_fields(
        best_versions(staged.withColumn("staged", route_output)),
        "direct",
        "staged",
        fields,
    )


def find_ignored_corrections(
    feed: DataFrame, facts: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return stored values that differ from the current feed. Loads are insert-only and never apply these updates."""
    fields = ("date_key", "inspection_type", *_OUTCOME_COLUMNS)
    stored = facts.select("inspection_id", struct(*fields).alias("stored"))
    records = get_accepted_for_inspections(
        feed, stored, Scratch(feed.sparkSession, "corrections")
    )
    with_counts = with_tier_counts(
        clean_outcome(records, rules), TAGGED.entries(col("violations")), rules
    )
    comparison = with_counts.withColumn(
        "date_key", date_key("inspection_date")
    ).withColumn("feed", struct(*fields))
    return _diff_fields(comparison, "stored", "feed", fields)


def compare_parsers(feed: DataFrame) -> DataFrame:
    """Count the tagged grammar's missing and extra citations per violation code, relative to the delimited grammar."""
    violations_text = col("violations")
    code = col("violation_code")
    codes_by_route = {
        "direct": transform(TAGGED.entries(violations_text), entry_code),
        "staged": transform(DELIMITED.entries(violations_text), entry_code),
    }
    records = best_versions(parse_id_and_date(feed).withColumns(codes_by_route))
    citations = records.select(
        "inspection_id",
        size("direct").alias("direct_entries"),
        posexplode(concat("direct", "staged")).alias("position", "violation_code"),
    )
    is_direct = col("position") < col("direct_entries")
    # The rows are still partitioned by inspection, so this aggregation needs no shuffle.
    per_record = citations.groupBy("inspection_id", code).agg(
        count_if(is_direct).alias("direct"), count_if(~is_direct).alias("staged")
    )
    count_diff = col("direct") - col("staged")
    return per_record.groupBy(code).agg(
        F.sum("direct").alias("direct_citations"),
        F.sum("staged").alias("staged_citations"),
        F.sum(greatest(-count_diff, lit(0))).alias("lost_citations"),
        F.sum(greatest(count_diff, lit(0))).alias("extra_citations"),
        count_if(count_diff != 0).alias("affected_inspections"),
    )


def _diff_fields(
    rows: DataFrame, left: str, right: str, fields: Sequence[str]
) -> DataFrame:
    """Return one row per inspection and field where the ``left`` and ``right`` struct columns differ."""

    def compare_field(field: str) -> Column:
        left_value = col(left)[field]
        right_value = col(right)[field]
        # Compare results case-insensitively, because the routes capitalize some of them differently.
        is_equal = (
            lower(left_value).eqNullSafe(lower(right_value))
            if field == "results"
            else left_value.eqNullSafe(right_value)
        )
        return struct(
            lit(field).alias("field"),
            left_value.cast("string").alias(f"{left}_value"),
            right_value.cast("string").alias(f"{right}_value"),
            is_equal.alias("same"),
        )

    return (
        rows.select("inspection_id", inline(array(*map(compare_field, fields))))
        .where(~col("same"))
        .drop("same")
    )
