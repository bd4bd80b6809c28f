"""Parse feed strings into typed values. Invalid input returns null and never raises, regardless of ANSI mode."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    current_date,
    datediff,
    dayofmonth,
    lit,
    month,
    regexp_substr,
    rlike,
    substring,
    when,
    year,
)

from platewatch.functions.text import SPACE, strip
from platewatch.rules import MISSING_DATE, BoundingBox
from platewatch.schemas import COORDINATE

# Spark's casts also accept values such as "41.7d", "NaN" and "2024", so validate the format before casting.
_INTEGER = rf"^{SPACE}*[+-]?[0-9]+{SPACE}*\z"
_DECIMAL = (
    rf"^{SPACE}*[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?{SPACE}*\z"
)
_DATE = r"^(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
_ZIP = r"(?<![\p{L}\p{N}_])[0-9]{5}(?![\p{L}\p{N}_])"


def whole_number(text: Column | str) -> Column:
    """Parse optionally signed ASCII digits as a bigint: ``' 012'`` is 12; ``'12.0'`` and overflows are null."""
    return when(rlike(text, lit(_INTEGER)), strip(text).try_cast("bigint"))


def calendar_date(text: Column | str) -> Column:
    """Parse the date part of an ISO timestamp, ignoring the time and UTC offset.

    Null or empty input returns the ``MISSING_DATE`` sentinel. An invalid year-month-day returns null.
    """
    date_str = coalesce(substring(text, 1, len("yyyy-MM-dd")), lit(""))
    return when(date_str.rlike(_DATE), date_str.try_cast("date")).when(
        date_str == "", date_literal(MISSING_DATE)
    )


def date_literal(value: date) -> Column:
    """Build a date literal from its ISO string to avoid time zone conversion between Python and the JVM."""
    return lit(value.isoformat()).cast("date")


def days_since(as_of: date | None, date_col: Column | str) -> Column:
    """Return the number of days from ``date_col`` to ``as_of``, or to the current date if ``as_of`` is None."""
    return datediff(date_literal(as_of) if as_of else current_date(), date_col)


def date_key(date_col: Column | str) -> Column:
    """Convert a date to an integer key in yyyyMMdd format."""
    return (
        year(date_col) * 10_000 + month(date_col) * 100 + dayofmonth(date_col)
    ).cast("bigint")


def zip_code(text: Column | str) -> Column:
    """Extract the first standalone five-digit token: ``'21301-4410'`` matches, ``'QM21301'`` does not."""
    return regexp_substr(text, lit(_ZIP))


def clean_decimal_text(text: Column | str) -> Column:
    """Return the stripped text if it is a decimal number with optional sign and exponent, otherwise null."""
    return when(rlike(text, lit(_DECIMAL)), strip(text))


def validate_coordinates(
    latitude: Column, longitude: Column, box: BoundingBox
) -> dict[str, Column]:
    """Round decimal or string coordinates to six places. Both are null unless the point lies within ``box``."""
    lat = latitude.try_cast("double")
    lon = longitude.try_cast("double")
    in_bounds = lat.between(box.south, box.north) & lon.between(box.west, box.east)
    return {
        "latitude": when(in_bounds, latitude.try_cast(COORDINATE)),
        "longitude": when(in_bounds, longitude.try_cast(COORDINATE)),
    }


def parse_coordinate(decimal_text: Column) -> Column:
    """Parse a decimal string, rounded to six places. Returns null if the result has more than three integer digits."""
    # Rescaling a value such as 1e-999999999 exactly would take hours, and it rounds to zero at six places anyway.
    is_near_zero = F.abs(decimal_text.try_cast("double")) < 1e-9
    return when(is_near_zero, "0").otherwise(decimal_text).try_cast(COORDINATE)
