"""Parse violations text into citation rows and per-inspection counts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_remove, col, posexplode, size, transform

from platewatch.functions.grammars import Grammar, entry_code
from platewatch.functions.labels import severity_tier, severity_weight
from platewatch.functions.text import cut
from platewatch.rules import DEFAULT_RULES, Rules
from platewatch.schemas import COUNT_COLUMNS, FACT_VIOLATIONS


def parse_citations(
    records: DataFrame,
    keys: Sequence[str],
    grammar: Grammar,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Parse each record's ``violations`` text into one row per entry, numbered by ``entry_no``, without a shuffle."""
    return explode_citations(
        records, keys, grammar.entries(col("violations")), grammar, rules
    )


def explode_citations(
    records: DataFrame,
    keys: Sequence[str],
    entries: Column,
    grammar: Grammar,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Explode ``entries``, an array already split by ``grammar``, into one citation row per element."""
    exploded = records.select(*keys, posexplode(entries).alias("position", "entry"))
    description, comment = grammar.fields(col("entry"))
    code = col("violation_code")
    return exploded.withColumn("violation_code", entry_code(col("entry"))).select(
        *keys,
        (col("position") + 1).alias("entry_no"),
        code,
        cut(description, FACT_VIOLATIONS.widths["violation_description"]).alias(
            "violation_description"
        ),
        severity_tier(code, rules).alias("severity_tier"),
        severity_weight(code, rules).alias("severity_weight"),
        comment.alias("inspector_comment"),
    )


def with_tier_counts(
    records: DataFrame, entries: Column, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Add the priority, serious, core and total counts of each record's ``entries``, without exploding them."""
    codes = transform(entries, entry_code)
    with_weights = records.withColumn(
        "_weights", transform(codes, lambda code: severity_weight(code, rules))
    )
    total_count = size("_weights")
    tier_counts = [
        total_count - size(array_remove("_weights", weight)) for weight in (3, 2, 1)
    ]
    return with_weights.withColumns(
        dict(zip(COUNT_COLUMNS, [*tier_counts, total_count], strict=True))
    ).drop("_weights")
