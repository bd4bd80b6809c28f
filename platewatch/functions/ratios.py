"""Ratios with exact rounding. Floating-point division would round ties such as 41.665 inconsistently."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, col, lit, when


def exact_ratio(numerator: Column, denominator: Column, places: int = 2) -> Column:
    """Divide a bigint or decimal by a count and return a decimal, rounding half away from zero.

    Returns null if the count is 0.
    """
    return _rounded_quotient(numerator * 10**places, denominator) * Decimal(1).scaleb(
        -places
    )


def ratio(numerator: str, denominator: str) -> Column:
    """Divide one column by another, rounded to two decimal places."""
    return _rounded_quotient(col(numerator) * 100, col(denominator)) / 100


def percentage(numerator: str, denominator: str) -> Column:
    """Return one column as a percentage of another, rounded to two decimal places."""
    return _rounded_quotient(col(numerator) * 10_000, col(denominator)) / 100


def total(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(column), lit(0))


def _rounded_quotient(numerator: Column, denominator: Column) -> Column:
    rounding_offset = when(numerator < 0, -denominator).otherwise(denominator)
    return call_function(
        "div", numerator * 2 + rounding_offset, when(denominator > 0, denominator * 2)
    )
