"""Data-quality checks of the feed and of the stored tables."""

import operator
from collections.abc import Iterable, Iterator, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    length,
    lit,
    posexplode,
    size,
    struct,
    when,
)

from platewatch.functions.grammars import TAGGED
from platewatch.functions.labels import map_severity
from platewatch.functions.ratios import total
from platewatch.functions.text import default_if_empty, strip
from platewatch.operators.cleaning import clean_fields
from platewatch.operators.relational import union_all
from platewatch.operators.screening import parse_id_and_date
from platewatch.operators.star import Star
from platewatch.rules import DEFAULT_RULES, MISSING_LICENSE, UNKNOWN_NAME, Rules
from platewatch.schemas import STAR_TABLES, Table
from platewatch.session import run_concurrently


def feed_quality_profile(feed: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Count the records per batch that cleaning would reject, fill with a default or leave with a missing value."""
    records = clean_fields(
        parse_id_and_date(
            feed.withColumn("undated", default_if_empty("inspection_date", "") == "")
        ),
        rules,
    )
    violations_text = col("violations")
    checks = {
        "bad_ids": col("inspection_id").isNull(),
        "bad_dates": col("inspection_date").isNull(),
        "missing_dates": col("undated"),
        "unlicensed": col("license_number") == MISSING_LICENSE,
        "unnamed": col("dba_name") == UNKNOWN_NAME,
        "no_zip": col("zip_code").isNull(),
        "no_coordinates": col("latitude").isNull(),
        "unparsed_violations": (size(TAGGED.entries(violations_text)) == 0)
        & (strip(violations_text) != ""),
    }
    flags = records.select(
        "batch_no", *(check.alias(name) for name, check in checks.items())
    )
    return flags.groupBy("batch_no").agg(
        count("*").alias("records"), *(count_if(name).alias(name) for name in checks)
    )


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count of each named table without reading any columns."""
    counts = {
        name: df.agg(count("*").alias("row_count")) for name, df in tables.items()
    }
    return union_all(
        count_df.select(lit(name).alias("table_name"), "row_count")
        for name, count_df in counts.items()
    )


def count_rows(tables: Mapping[str, DataFrame]) -> dict[str, int]:
    """Count each table's rows concurrently and return a dict in the order of ``tables``."""
    spark = next(iter(tables.values())).sparkSession
    return run_concurrently(spark, {name: df.count for name, df in tables.items()})


def column_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each column's ordinal position, data type and non-null count. Each table is scanned once."""

    def profile_table(name: str, df: DataFrame) -> DataFrame:
        counts = df.agg(
            count("*").alias("row_count"),
            array(*map(count, df.columns)).alias("filled"),
        )
        column_names, data_types = map(list, zip(*df.dtypes, strict=True))
        position = col("place")
        return counts.select(
            "row_count", posexplode("filled").alias("place", "filled_rows")
        ).select(
            lit(name).alias("table_name"),
            lit(column_names)[position].alias("column_name"),
            (position + 1).alias("column_no"),
            lit(data_types)[position].alias("data_type"),
            "row_count",
            "filled_rows",
        )

    return union_all(profile_table(name, df) for name, df in tables.items())


def constraint_audit(star: Star) -> DataFrame:
    """Count the rows that violate each primary key, unique, not-null, max-length and foreign key constraint."""
    return union_all(
        audit_df.select(lit(table.name).alias("table_name"), "rule", "bad_rows")
        for table in STAR_TABLES
        for audit_df in _audit_table(star, table)
    )


def stored_count_audit(star: Star, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the stored violation counts that do not match the inspection's citation rows."""
    tiers = ("priority", "serious", "core")
    tier = map_severity(col("violation_code"), rules, *tiers)
    actual_counts = star.violations.groupBy("inspection_id").agg(
        *(count_if(tier == name).alias(name) for name in tiers),
        count("*").alias("total"),
    )
    comparisons = [
        struct(
            lit(name).alias("measure"),
            col(f"{name}_violations_count").alias("stored_count"),
            coalesce(name, lit(0)).alias("actual_count"),
        )
        for name in (*tiers, "total")
    ]
    compared = star.facts.join(actual_counts, "inspection_id", "left").select(
        "inspection_id", inline(array(*comparisons))
    )
    return compared.where(~col("stored_count").eqNullSafe(col("actual_count")))


def _audit_table(star: Star, table: Table) -> Iterator[DataFrame]:
    df, row_count = star.table(table), col("count")
    missing_required = _any_of(
        col(field.name).isNull() for field in table.fields if field.required
    )
    exceeds_width = _any_of(
        length(name) > width for name, width in table.widths.items()
    )
    counts_by_key = df.groupBy(table.key).agg(
        count("*").alias("count"),
        count_if(missing_required).alias("incomplete"),
        count_if(exceeds_width).alias("too_wide"),
    )
    invalid_key_count = when(col(table.key).isNull() | (row_count > 1), row_count)
    yield _count_constraint_violations(
        counts_by_key,
        {
            "primary_key": invalid_key_count,
            "not_null": col("incomplete"),
            "width": col("too_wide"),
        },
    )

    if table.natural_key:
        yield _count_constraint_violations(
            df.groupBy(*table.natural_key).count().where(row_count > 1),
            {"unique": row_count},
        )

    tables_by_name = {parent.name: parent for parent in STAR_TABLES}
    for field in table.fields:
        if field.parent:
            foreign_key_counts = (
                df.where(col(field.name).isNotNull()).groupBy(field.name).count()
            )
            orphans = foreign_key_counts.join(
                star.table(tables_by_name[field.parent]), field.name, "left_anti"
            )
            yield _count_constraint_violations(
                orphans, {f"foreign_key:{field.name}": row_count}
            )


def _count_constraint_violations(
    grouped_df: DataFrame, counts_by_rule: Mapping[str, Column]
) -> DataFrame:
    totals = grouped_df.agg(
        *(total(count_col).alias(rule) for rule, count_col in counts_by_rule.items())
    )
    return totals.unpivot([], None, "rule", "bad_rows")


def _any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, lit(False))
